-- Roles as the service acts on them: 'user' or 'admin', anything else 'user'.
SELECT id, role, CASE WHEN role IN ('user', 'admin') THEN role ELSE 'user' END AS role_normalised FROM app_users
