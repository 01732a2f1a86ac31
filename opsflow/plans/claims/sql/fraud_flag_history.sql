WITH clean AS (SELECT * FROM {{claims_clean}} WHERE claim_date IS NOT NULL),
signals AS (
    SELECT d.member_id,
           d.claim_date AS as_of,
           count(*) AS total_claims_30d,
           sum(c.claim_amount)::DECIMAL(28, 2) AS total_amount_30d,
           count(*) FILTER (c.status = 'pending') AS pending_count,
           total_claims_30d > 10 OR total_amount_30d > 20000 OR pending_count > 5 AS is_flagged
    FROM (SELECT DISTINCT member_id, claim_date FROM clean) d
    JOIN clean c ON c.member_id IS NOT DISTINCT FROM d.member_id
                AND c.claim_date BETWEEN d.claim_date - 30 AND d.claim_date
    GROUP BY d.member_id, d.claim_date
)
SELECT *,
       is_flagged AND NOT lag(is_flagged, 1, false) OVER (PARTITION BY member_id ORDER BY as_of)
           AS newly_flagged
FROM signals
