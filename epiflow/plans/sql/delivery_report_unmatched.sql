-- Delivery callbacks that change nothing: id or status missing, or no log row with that message id.
SELECT received_seq, received_at, id, status,
       CASE WHEN id IS NULL OR id = '' OR status IS NULL OR status = '' THEN 'missing' ELSE 'no_match' END AS reason
FROM sms_delivery_reports
WHERE id IS NULL OR id = '' OR status IS NULL OR status = ''
   OR id NOT IN (SELECT providerMessageId FROM sms_logs WHERE providerMessageId IS NOT NULL)
