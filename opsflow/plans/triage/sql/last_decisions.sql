SELECT *
FROM {{priced_decisions}}
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC NULLS LAST, triage_id DESC) = 1
