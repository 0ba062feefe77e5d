-- Activations of existing users: ban lifted, latest request time.
SELECT string_split(path, '/')[-2] AS id, false AS banned, NULL::VARCHAR AS banReason,
       NULL::TIMESTAMPTZ AS banExpires, max(received_at) AS updatedAt
FROM request_log
WHERE method = 'POST' AND regexp_full_match(path, '/api/users/[^/]+/activate')
  AND string_split(path, '/')[-2] IN (SELECT id FROM app_users)
GROUP BY 1
