SELECT status, count(*) AS claim_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM raw_claims
WHERE created_at > TIMESTAMPTZ '2026-04-16 00:00:00+00'
GROUP BY status
