-- Notifications left after logged deletions.
SELECT * FROM notifications
WHERE id NOT IN (
  SELECT string_split(path, '/')[-1] FROM request_log
  WHERE method = 'DELETE' AND starts_with(path, '/api/notifications/')
)
