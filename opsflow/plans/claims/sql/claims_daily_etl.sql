WITH loaded AS (
    SELECT * FROM raw_claims WHERE created_at IS NULL OR created_at::DATE <= DATE '2026-07-14'
),
checks(check_name, rows_checked, failures) AS (
    WITH raw_claims AS (SELECT * FROM loaded),
    staged AS {{staged_claims}},
    clean AS {{claims_clean}},
    signals AS {{fraud_signals}}
    SELECT 'staged_id_unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM staged GROUP BY claim_id HAVING count(claim_id) > 1))
    FROM staged
    UNION ALL
    SELECT 'clean_id_unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM clean GROUP BY claim_id HAVING count(claim_id) > 1))
    FROM clean
    UNION ALL
    SELECT 'clean_id_not_null', count(*), count(*) - count(claim_id) FROM clean
    UNION ALL
    SELECT 'clean_member_not_null', count(*), count(*) - count(member_id) FROM clean
    UNION ALL
    SELECT 'clean_amount_not_null', count(*), count(*) - count(claim_amount) FROM clean
    UNION ALL
    SELECT 'clean_status_accepted', count(*),
           count(*) FILTER (status NOT IN ('pending', 'approved', 'rejected', 'under_review'))
    FROM clean
    UNION ALL
    SELECT 'signals_member_unique', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM signals GROUP BY member_id HAVING count(member_id) > 1))
    FROM signals
    UNION ALL
    SELECT 'signals_member_not_null', count(*), count(*) - count(member_id) FROM signals
)
SELECT *, failures = 0 AS passed, bool_and(failures = 0) OVER () AS published FROM checks
