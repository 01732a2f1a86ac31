SELECT id AS claim_id,
       member_id,
       amount::DECIMAL(18, 2) AS claim_amount,
       lower(regexp_replace(description, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS description,
       lower(status) AS status,
       created_at::DATE AS claim_date,
       created_at AS created_at_ts
FROM raw_claims
WHERE id IS NOT NULL AND amount > 0
