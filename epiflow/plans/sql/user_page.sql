-- First page (20) of users, newest first, with the total.
WITH ordered AS (
  SELECT *, row_number() OVER (ORDER BY createdAt DESC, id ASC) AS position, count(*) OVER () AS total
  FROM app_users
)
SELECT id, coalesce(name, '') AS name, coalesce(name, '') AS fullName,
       coalesce(lower(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))), '') AS email, emailVerified, image,
       CASE WHEN role IN ('user', 'admin') THEN role ELSE 'user' END AS role,
       CASE WHEN banned THEN 'inactive' ELSE 'active' END AS status, banned, banReason,
       strftime(banExpires AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.') || lpad((microsecond(banExpires AT TIME ZONE 'UTC') // 1000 % 1000)::VARCHAR, 3, '0') || 'Z' AS banExpires, strftime(createdAt AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.') || lpad((microsecond(createdAt AT TIME ZONE 'UTC') // 1000 % 1000)::VARCHAR, 3, '0') || 'Z' AS createdAt, strftime(updatedAt AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.') || lpad((microsecond(updatedAt AT TIME ZONE 'UTC') // 1000 % 1000)::VARCHAR, 3, '0') || 'Z' AS updatedAt, position::BIGINT AS position, total::BIGINT AS total
FROM ordered WHERE position <= 20
ORDER BY position
