SELECT id, member_id, amount, status, created_at
FROM raw_claims
WHERE status = 'pending' AND created_at::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
