-- Every recipient's unread notifications ranked newest first.
SELECT recipientId, id, type, title, sentAt,
       row_number() OVER (PARTITION BY recipientId ORDER BY sentAt DESC, id ASC)::BIGINT AS rank
FROM notifications
WHERE NOT read
