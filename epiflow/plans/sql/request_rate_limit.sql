-- Fixed window per client opened by its first request: limit 100 per 60 s, replayed row by row.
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
)
SELECT request_id, client_key, allowed, window_start FROM fold
