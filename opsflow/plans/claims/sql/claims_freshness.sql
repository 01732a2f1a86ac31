WITH clean AS {{claims_clean}}
(SELECT 'day' AS scope, claim_date, count(*) AS claim_count,
        sum(claim_amount)::DECIMAL(28, 2) AS total_amount
 FROM clean
 WHERE claim_date IS NOT NULL
 GROUP BY claim_date
 ORDER BY claim_date DESC
 LIMIT 7)
UNION ALL
SELECT 'total', NULL, count(*), sum(claim_amount)::DECIMAL(28, 2) FROM clean
