SELECT c.claim_id, c.member_id, c.claim_type, c.amount_eur,
       p.member_id IS NOT NULL AS policy_found, p.plan_type
FROM triage_claims c
LEFT JOIN member_policies p ON p.member_id = c.member_id
WHERE c.status = 'pending'
ORDER BY c.claim_id
