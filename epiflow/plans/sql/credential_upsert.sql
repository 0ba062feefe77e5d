-- Password settings as an upsert of each user's credential account.
WITH req AS (
  SELECT request_id, received_at, method, path, user_id, body,
         CASE WHEN method = 'POST' AND path = '/api/users' THEN 'create'
              WHEN method = 'PATCH' AND path = '/api/users/me' THEN 'update_me'
              WHEN method = 'PATCH' AND regexp_full_match(path, '/api/users/[^/]+') THEN 'update'
              WHEN method = 'POST' AND regexp_full_match(path, '/api/users/[^/]+/deactivate') THEN 'deactivate'
              WHEN method = 'POST' AND regexp_full_match(path, '/api/users/[^/]+/password') THEN 'password'
         END AS route
  FROM request_log
), decoded AS (
  -- body parsed as JSON at most twice while it is a string, outer white space removed first
  SELECT *, CASE WHEN v1 IS NULL THEN NULL
                 WHEN json_type(v1) <> 'VARCHAR' THEN v1
                 WHEN trim(json_extract_string(v1, '$'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)) <> ''
                      AND json_valid(trim(json_extract_string(v1, '$'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)))
                   THEN trim(json_extract_string(v1, '$'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))::JSON
            END AS v
  FROM (SELECT *, CASE WHEN trim(body, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)) <> '' AND json_valid(trim(body, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)))
                       THEN trim(body, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))::JSON END AS v1
        FROM (SELECT * FROM req WHERE route IS NOT NULL))
), checked AS (
  SELECT *, CASE WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN ['body']
                 WHEN route = 'create' THEN list_sort(list_filter([CASE WHEN NOT coalesce((length(trim(CASE WHEN json_type(v, '$.name') = 'VARCHAR' THEN json_extract_string(v, '$.name') END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) >= 1), false) THEN 'name' END, CASE WHEN NOT coalesce((NOT starts_with(CASE WHEN json_type(v, '$.email') = 'VARCHAR' THEN json_extract_string(v, '$.email') END, '.') AND NOT contains(CASE WHEN json_type(v, '$.email') = 'VARCHAR' THEN json_extract_string(v, '$.email') END, '..')
        AND regexp_full_match(CASE WHEN json_type(v, '$.email') = 'VARCHAR' THEN json_extract_string(v, '$.email') END, '[A-Za-z0-9_''+.-]*[A-Za-z0-9_+-]@([A-Za-z0-9][A-Za-z0-9-]*\.)+[A-Za-z]{2,}')), false) THEN 'email' END, CASE WHEN (json_type(v, '$.password') IS NOT NULL) AND NOT coalesce((length(CASE WHEN json_type(v, '$.password') = 'VARCHAR' THEN json_extract_string(v, '$.password') END) >= 8), false) THEN 'password' END, CASE WHEN (json_type(v, '$.role') IS NOT NULL) AND NOT coalesce((CASE WHEN json_type(v, '$.role') = 'VARCHAR' THEN json_extract_string(v, '$.role') END IN ('user', 'admin')), false) THEN 'role' END], lambda x: x IS NOT NULL))
                 WHEN route = 'update' THEN list_sort(list_filter([CASE WHEN (json_type(v, '$.name') IS NOT NULL) AND NOT coalesce((length(trim(CASE WHEN json_type(v, '$.name') = 'VARCHAR' THEN json_extract_string(v, '$.name') END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) >= 1), false) THEN 'name' END, CASE WHEN (json_type(v, '$.email') IS NOT NULL) AND NOT coalesce((NOT starts_with(CASE WHEN json_type(v, '$.email') = 'VARCHAR' THEN json_extract_string(v, '$.email') END, '.') AND NOT contains(CASE WHEN json_type(v, '$.email') = 'VARCHAR' THEN json_extract_string(v, '$.email') END, '..')
        AND regexp_full_match(CASE WHEN json_type(v, '$.email') = 'VARCHAR' THEN json_extract_string(v, '$.email') END, '[A-Za-z0-9_''+.-]*[A-Za-z0-9_+-]@([A-Za-z0-9][A-Za-z0-9-]*\.)+[A-Za-z]{2,}')), false) THEN 'email' END, CASE WHEN (json_type(v, '$.role') IS NOT NULL) AND NOT coalesce((CASE WHEN json_type(v, '$.role') = 'VARCHAR' THEN json_extract_string(v, '$.role') END IN ('user', 'admin')), false) THEN 'role' END, CASE WHEN (json_type(v, '$.banned') IS NOT NULL) AND NOT coalesce((json_type(v, '$.banned') = 'BOOLEAN'), false) THEN 'banned' END], lambda x: x IS NOT NULL))
                 WHEN route = 'update_me' THEN list_sort(list_filter([CASE WHEN (json_type(v, '$.name') IS NOT NULL) AND NOT coalesce((length(trim(CASE WHEN json_type(v, '$.name') = 'VARCHAR' THEN json_extract_string(v, '$.name') END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) >= 1), false) THEN 'name' END, CASE WHEN (json_type(v, '$.image') IS NOT NULL) AND NOT coalesce((json_type(v, '$.image') IN ('VARCHAR', 'NULL')), false) THEN 'image' END], lambda x: x IS NOT NULL))
                 WHEN route = 'deactivate' THEN list_sort(list_filter([CASE WHEN (json_type(v, '$.reason') IS NOT NULL) AND NOT coalesce((length(trim(CASE WHEN json_type(v, '$.reason') = 'VARCHAR' THEN json_extract_string(v, '$.reason') END, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) <= 500), false) THEN 'reason' END], lambda x: x IS NOT NULL))
                 WHEN route = 'password' THEN list_sort(list_filter([CASE WHEN NOT coalesce((length(CASE WHEN json_type(v, '$.password') = 'VARCHAR' THEN json_extract_string(v, '$.password') END) >= 8), false) THEN 'password' END], lambda x: x IS NOT NULL))
            END AS errors
  FROM decoded
), last AS (
  SELECT string_split(path, '/')[-2] AS userId, arg_max(request_id, (received_at, request_id)) AS request_id,
         max(received_at) AS last_at
  FROM checked WHERE route = 'password' AND len(errors) = 0
    AND string_split(path, '/')[-2] IN (SELECT id FROM app_users)
  GROUP BY 1
)
SELECT l.userId, coalesce(a.id, 'acc_req_' || l.request_id) AS id, coalesce(a.accountId, l.userId) AS accountId,
       a.id IS NULL AS created, l.last_at AS updatedAt
FROM last l LEFT JOIN auth_accounts a ON a.userId = l.userId AND a.providerId = 'credential'
