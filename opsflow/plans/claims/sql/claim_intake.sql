WITH fields AS (
    SELECT message_id, received_at, doc,
           CASE WHEN json_type(doc, '$.member_id') IN ('BIGINT', 'UBIGINT')
                  OR json_type(doc, '$.member_id') = 'VARCHAR' AND length(doc ->> '$.member_id') <= 50
                THEN doc ->> '$.member_id' END AS member,
           CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(doc ->> '$.amount', '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(doc ->> '$.amount' AS DECIMAL(10, 2)) END AS money,
           list_has_any(
               [coalesce((doc -> '$.member_id')::VARCHAR, 'null'),
                coalesce((doc -> '$.amount')::VARCHAR, 'null')],
               ['null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]', '{}']) AS blank
    FROM {{parsed_messages}}
    WHERE channel = 'claims.post'
),
judged AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN blank THEN 'missing_field'
                WHEN member IS NULL OR money IS NULL THEN 'invalid_value' END AS reject_reason
    FROM fields
)
SELECT message_id, reject_reason, message_id AS claim_id, member AS member_id, money AS amount,
       CASE coalesce(json_type(doc, '$.description'), 'absent')
            WHEN 'absent' THEN '' WHEN 'VARCHAR' THEN doc ->> '$.description' END AS description,
       'pending' AS status, received_at AS created_at
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT message_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
