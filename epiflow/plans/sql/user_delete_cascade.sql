-- Deleted users with the sessions and accounts removed with them.
WITH deleted AS (
  SELECT DISTINCT CASE WHEN string_split(path, '/')[-1] = 'me' THEN user_id ELSE string_split(path, '/')[-1] END AS id
  FROM request_log
  WHERE method = 'DELETE' AND regexp_full_match(path, '/api/users/[^/]+')
)
SELECT d.id,
       (SELECT count(*) FROM auth_sessions s WHERE s.userId = d.id)::BIGINT AS sessions_removed,
       (SELECT count(*) FROM auth_accounts a WHERE a.userId = d.id OR a.accountId = d.id)::BIGINT AS accounts_removed
FROM deleted d WHERE d.id IN (SELECT id FROM app_users)
