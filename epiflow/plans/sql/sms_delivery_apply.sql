-- SMS log after folding delivery callbacks in arrival order, column by column.
WITH reports AS (
  SELECT * FROM sms_delivery_reports
  WHERE id IS NOT NULL AND id <> '' AND status IS NOT NULL AND status <> ''
), folded AS (
  SELECT id AS pmid,
         arg_max(status, received_seq) AS delivery_status,
         arg_max(received_at, received_seq) AS updated_at,
         arg_max(CASE WHEN status = 'Success' THEN 'delivered' ELSE 'failed' END, received_seq)
           FILTER (WHERE status IN ('Success', 'Failed', 'Rejected')) AS new_status,
         arg_max(received_at, received_seq) FILTER (WHERE status = 'Success') AS delivered_at,
         arg_max(coalesce(failureReason, status), received_seq) FILTER (WHERE status IN ('Failed', 'Rejected'))
           AS new_error
  FROM reports GROUP BY id
)
SELECT l.id, recipientPhone, message, provider, providerMessageId,
       coalesce(new_status, status) AS status, coalesce(delivery_status, deliveryStatus) AS deliveryStatus,
       coalesce(delivered_at, deliveredAt) AS deliveredAt, coalesce(new_error, error) AS error,
       createdAt, coalesce(updated_at, updatedAt) AS updatedAt
FROM sms_logs l LEFT JOIN folded f ON f.pmid = l.providerMessageId
