-- Notifications after logged partial updates: each field takes the value of
-- the last request that gives it with the right JSON type.
WITH req AS (
  SELECT request_id, received_at, string_split(path, '/')[-1] AS notification_id, body
  FROM request_log
  WHERE method = 'PATCH' AND starts_with(path, '/api/notifications/') AND NOT ends_with(path, '/read')
    AND path <> '/api/notifications/me/read-all'
), decoded AS (
  -- the body parsed as JSON at most twice while it is a string, outer white space removed first
  SELECT *, CASE WHEN v1 IS NULL THEN NULL
                 WHEN json_type(v1) <> 'VARCHAR' THEN v1
                 WHEN trim(json_extract_string(v1, '$'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)) <> ''
                      AND json_valid(trim(json_extract_string(v1, '$'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)))
                   THEN trim(json_extract_string(v1, '$'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))::JSON
            END AS v
  FROM (SELECT *, CASE WHEN trim(body, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)) <> '' AND json_valid(trim(body, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)))
                       THEN trim(body, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))::JSON END AS v1
        FROM req)
), fields AS (
  SELECT notification_id, received_at,
         row_number() OVER (PARTITION BY notification_id ORDER BY received_at, request_id) AS seq,
         CASE WHEN json_type(v, '$.recipientId') = 'VARCHAR' THEN json_extract_string(v, '$.recipientId') END AS v_recipientId,
         CASE WHEN json_type(v, '$.type') = 'VARCHAR' THEN json_extract_string(v, '$.type') END AS v_type,
         CASE WHEN json_type(v, '$.title') = 'VARCHAR' THEN json_extract_string(v, '$.title') END AS v_title,
         CASE WHEN json_type(v, '$.message') = 'VARCHAR' THEN json_extract_string(v, '$.message') END AS v_message,
         CASE WHEN json_type(v, '$.link') = 'VARCHAR' THEN json_extract_string(v, '$.link') END AS v_link,
         CASE WHEN json_type(v, '$.deliveryChannel') = 'VARCHAR' THEN json_extract_string(v, '$.deliveryChannel') END AS v_deliveryChannel,
         CASE WHEN json_type(v, '$.read') = 'BOOLEAN' THEN json_extract(v, '$.read')::BOOLEAN END AS v_read,
         CASE WHEN json_type(v, '$.sentAt') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(v, '$.sentAt'),
                     '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$')
              THEN try_cast(json_extract_string(v, '$.sentAt') AS TIMESTAMPTZ) END AS v_sentAt
  FROM decoded
  WHERE json_type(v) = 'OBJECT'
), last AS (
  SELECT notification_id, max(received_at) AS last_at,
         arg_max(v_recipientId, seq) FILTER (WHERE v_recipientId IS NOT NULL) AS p_recipientId,
         arg_max(v_type, seq) FILTER (WHERE v_type IS NOT NULL) AS p_type,
         arg_max(v_title, seq) FILTER (WHERE v_title IS NOT NULL) AS p_title,
         arg_max(v_message, seq) FILTER (WHERE v_message IS NOT NULL) AS p_message,
         arg_max(v_link, seq) FILTER (WHERE v_link IS NOT NULL) AS p_link,
         arg_max(v_deliveryChannel, seq) FILTER (WHERE v_deliveryChannel IS NOT NULL) AS p_deliveryChannel,
         arg_max(v_read, seq) FILTER (WHERE v_read IS NOT NULL) AS p_read,
         arg_max(v_sentAt, seq) FILTER (WHERE v_sentAt IS NOT NULL) AS p_sentAt
  FROM fields GROUP BY notification_id
)
SELECT n.id, coalesce(p_recipientId, recipientId) AS recipientId, coalesce(p_type, type) AS type,
       coalesce(p_title, title) AS title, coalesce(p_message, message) AS message,
       coalesce(p_read, read) AS read, coalesce(p_link, link) AS link,
       coalesce(p_deliveryChannel, deliveryChannel) AS deliveryChannel,
       coalesce(p_sentAt, sentAt) AS sentAt, createdAt, last_at AS updatedAt
FROM notifications n JOIN last l ON l.notification_id = n.id
