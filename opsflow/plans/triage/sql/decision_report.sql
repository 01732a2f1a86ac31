SELECT triage_id, claim_id, claim_type, amount_eur, decision, confidence, reason, created_at
FROM decisions JOIN triage_claims USING (claim_id)
ORDER BY created_at DESC NULLS LAST, triage_id
