SELECT message_id, received_at, body, doc,
       CASE WHEN json_type(doc, '$.claim_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.claim_id' AS BIGINT) END AS claim_id
FROM {{parsed_messages}}
WHERE channel = 'claims.submitted'
