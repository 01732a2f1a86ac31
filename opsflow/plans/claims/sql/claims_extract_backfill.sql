SELECT created_at::DATE AS claim_date,
       count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM raw_claims
WHERE created_at IS NOT NULL
GROUP BY ALL
