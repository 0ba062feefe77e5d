-- Recipient phone numbers in international form with the 254 prefix.
WITH d AS (SELECT id, recipientPhone, regexp_replace(recipientPhone, '[^0-9]', '', 'g') AS digits FROM sms_logs)
SELECT id, recipientPhone,
       '+' || CASE WHEN starts_with(digits, '254') THEN digits
                   WHEN starts_with(digits, '0') THEN '254' || substr(digits, 2)
                   ELSE '254' || digits END AS phone
FROM d
