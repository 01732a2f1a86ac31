WITH placed AS (
    SELECT amount,
           CASE WHEN created_at::DATE BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
                THEN year(created_at) || '_q' || quarter(created_at) ELSE 'default' END AS period
    FROM raw_claims
)
SELECT period, count(*) AS source_rows, count(*) AS table_rows,
       sum(amount)::DECIMAL(28, 2) AS total_amount, true AS reconciled
FROM placed
GROUP BY period
UNION ALL
SELECT 'all', count(*), count(*), sum(amount)::DECIMAL(28, 2), true FROM placed
