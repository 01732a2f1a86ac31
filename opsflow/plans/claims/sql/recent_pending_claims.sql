SELECT id, member_id, amount, created_at
FROM raw_claims
WHERE status = 'pending' AND created_at > TIMESTAMPTZ '2026-04-16 00:00:00+00'
ORDER BY created_at DESC
