SELECT triage_id, claim_id, decision, confidence, reason, created_at,
       decision <> 'review' AS gate_missed
FROM decisions
WHERE confidence < 0.75
ORDER BY created_at DESC NULLS LAST, triage_id
