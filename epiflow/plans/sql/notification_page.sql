-- First page (20 rows) of all notifications, newest first, with the table total.
WITH ordered AS (
  SELECT *, row_number() OVER (ORDER BY sentAt DESC, id ASC) AS position, count(*) OVER () AS total
  FROM notifications
)
SELECT id, recipientId, type, title, message, read, link, deliveryChannel, sentAt, createdAt, updatedAt,
       position::BIGINT AS position, total::BIGINT AS total
FROM ordered
WHERE position BETWEEN 1 AND 20
ORDER BY position
