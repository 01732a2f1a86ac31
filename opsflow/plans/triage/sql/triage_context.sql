WITH histories AS (
    SELECT member_id,
           list(struct_pack(claim_id, claim_date, claim_type, amount_eur, status) ORDER BY position)
               AS recent_claims
    FROM {{recent_member_claims}}
    GROUP BY member_id
)
SELECT c.claim_id, c.member_id, c.claim_date, c.claim_type, c.amount_eur, s.description,
       p.member_id IS NOT NULL AS policy_found, p.plan_type, p.deductible_eur, p.annual_limit_eur,
       CASE WHEN p.member_id IS NOT NULL THEN coalesce(p.covered_services, []) END AS covered_services,
       h.recent_claims
FROM triage_claims c
JOIN {{sanitize_descriptions}} s ON s.claim_id = c.claim_id
JOIN histories h ON h.member_id = c.member_id
LEFT JOIN member_policies p ON p.member_id = c.member_id
WHERE c.status = 'pending'
