-- Per recipient: notifications, unread notifications and the newest send time.
SELECT recipientId, count(*)::BIGINT AS total, count(*) FILTER (WHERE NOT read)::BIGINT AS unread,
       max(sentAt) AS newest_sent_at
FROM notifications
GROUP BY recipientId
