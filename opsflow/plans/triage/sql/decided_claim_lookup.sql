SELECT d.claim_id, c.claim_id IS NOT NULL AS claim_found,
       c.member_id, c.claim_date, c.claim_type, c.amount_eur, s.description, c.status
FROM (SELECT DISTINCT claim_id FROM decisions WHERE claim_id IS NOT NULL) d
LEFT JOIN triage_claims c ON c.claim_id = d.claim_id
LEFT JOIN {{sanitize_descriptions}} s ON s.claim_id = d.claim_id
