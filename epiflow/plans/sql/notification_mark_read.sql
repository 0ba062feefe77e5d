-- Notifications after logged mark-as-read requests.
WITH req AS (
  SELECT request_id, received_at, string_split(path, '/')[-2] AS notification_id
  FROM request_log
  WHERE method = 'PATCH' AND starts_with(path, '/api/notifications/') AND ends_with(path, '/read')
), per_id AS (
  SELECT notification_id, count(*) AS n, max(received_at) AS marked_at FROM req GROUP BY 1
)
SELECT id, recipientId, type, title, message,
       CASE WHEN p.marked_at IS NOT NULL THEN true ELSE read END AS read,
       link, deliveryChannel, sentAt, createdAt,
       coalesce(p.marked_at, updatedAt) AS updatedAt,
       coalesce(p.n, 0)::BIGINT AS found_requests
FROM notifications n LEFT JOIN per_id p ON p.notification_id = n.id
