SELECT DISTINCT *,
       CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN body END AS doc
FROM inbound_messages
