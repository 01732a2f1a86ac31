SELECT c.claim_id,
       c.member_id,
       c.status,
       CASE WHEN p.member_id IS NULL THEN 'no_policy'
            WHEN NOT coalesce(list_contains(p.covered_services, c.claim_type), false) THEN 'not_covered'
            WHEN c.amount_eur > p.annual_limit_eur THEN 'over_limit'
            WHEN EXISTS (SELECT 1 FROM {{recent_member_claims}} r
                         WHERE r.member_id = c.member_id AND r.claim_id <> c.claim_id
                           AND r.claim_type = c.claim_type AND r.amount_eur = c.amount_eur
                           AND r.claim_date = c.claim_date) THEN 'duplicate'
            ELSE 'covered' END AS reason
FROM triage_claims c
LEFT JOIN member_policies p ON p.member_id = c.member_id
