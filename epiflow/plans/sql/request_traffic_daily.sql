-- Daily requests, distinct clients and rate-limited requests per method, route and app class.
WITH RECURSIVE ordered AS (
  SELECT request_id, coalesce(ip, remote_address, 'unknown') AS client_key,
         received_at AT TIME ZONE 'UTC' AS t,
         row_number() OVER (PARTITION BY coalesce(ip, remote_address, 'unknown')
                            ORDER BY received_at, request_id) AS rn
  FROM request_log
), fold AS (
  SELECT client_key, rn, request_id, t AS window_start, t + INTERVAL 60 SECOND AS reset_at,
         1 AS cnt, true AS allowed
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.client_key, o.rn, o.request_id,
         CASE WHEN o.t > f.reset_at THEN o.t ELSE f.window_start END,
         CASE WHEN o.t > f.reset_at THEN o.t + INTERVAL 60 SECOND ELSE f.reset_at END,
         CASE WHEN o.t > f.reset_at THEN 1 WHEN f.cnt >= 100 THEN f.cnt ELSE f.cnt + 1 END,
         CASE WHEN o.t > f.reset_at THEN true WHEN f.cnt >= 100 THEN false ELSE true END
  FROM fold f JOIN ordered o ON o.client_key = f.client_key AND o.rn = f.rn + 1
), classified AS (
  SELECT l.request_id, (l.received_at AT TIME ZONE 'UTC')::DATE AS day, l.method,
         regexp_replace(l.path, '^(/api/(users|notifications)/)([^/]+)',
                        CASE WHEN regexp_extract(l.path, '^/api/(users|notifications)/([^/]+)', 2) = 'me'
                             THEN '\1\3' ELSE '\1:id' END) AS route,
         CASE WHEN trim(l.app_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)) = 'dashboard' THEN 'dashboard' ELSE 'unknown' END AS app_class,
         coalesce(l.ip, l.remote_address, 'unknown') AS client_key,
         f.allowed
  FROM request_log l JOIN fold f ON f.request_id = l.request_id
)
SELECT day, method, route, app_class, count(*)::BIGINT AS requests,
       count(DISTINCT client_key)::BIGINT AS clients,
       count(*) FILTER (WHERE NOT allowed)::BIGINT AS rejected
FROM classified
GROUP BY day, method, route, app_class
