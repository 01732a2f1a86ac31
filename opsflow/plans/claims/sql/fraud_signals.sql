SELECT member_id,
       count(*) AS total_claims_30d,
       sum(claim_amount)::DECIMAL(28, 2) AS total_amount_30d,
       avg(claim_amount)::DOUBLE AS avg_amount_30d,
       count(*) FILTER (status = 'pending') AS pending_count,
       total_claims_30d > 10 OR total_amount_30d > 20000 OR pending_count > 5 AS is_flagged
FROM {{claims_clean}}
WHERE claim_date >= DATE '2026-06-15'
GROUP BY member_id
