SELECT triage_id, claim_id, created_at
FROM decisions
WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM triage_claims)
