-- Replay of mark-all-read requests: each unread notification is changed by
-- the first request of its recipient, in request order, received at or after
-- its creation.
WITH req AS (
  SELECT request_id, received_at, user_id FROM request_log
  WHERE method = 'PATCH' AND path = '/api/notifications/me/read-all' AND user_id IS NOT NULL
), candidates AS (
  SELECT n.id, r.request_id,
         row_number() OVER (PARTITION BY n.id ORDER BY r.received_at, r.request_id) AS rn
  FROM notifications n JOIN req r ON r.user_id = n.recipientId AND n.createdAt <= r.received_at
  WHERE NOT n.read
), assigned AS (
  SELECT id, request_id FROM candidates WHERE rn = 1
)
SELECT r.request_id, r.user_id, count(a.id)::BIGINT AS modified_count
FROM req r LEFT JOIN assigned a ON a.request_id = r.request_id
GROUP BY r.request_id, r.user_id
