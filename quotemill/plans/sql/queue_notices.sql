-- Every message, with the path in its payload if that is well formed.
SELECT id, msg_type, status, CASE WHEN json_valid(payload) THEN payload END AS body,
       CASE WHEN json_type(body, '$.filepath') = 'VARCHAR' THEN json_extract_string(body, '$.filepath') END AS filepath
FROM queue_messages
