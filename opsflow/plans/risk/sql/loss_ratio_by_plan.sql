WITH entries AS (
    SELECT member_id, day, greatest(monthly_premium_eur, 0)::DOUBLE / day(last_day(day)) AS earned
    FROM enrolments
    JOIN (SELECT DATE '2025-07-16' + range::INT AS day FROM range(364))
      ON day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    UNION ALL BY NAME
    SELECT member_id, claim_date AS day, amount_eur AS paid
    FROM triage_claims
    WHERE status = 'approved' AND amount_eur > 0 AND claim_date BETWEEN '2025-07-16' AND '2026-07-14'
)
SELECT plan AS plan_type, month, count(paid) AS paid_claims, coalesce(sum(paid), 0) AS paid_eur,
       coalesce(sum(earned), 0) AS earned_eur, paid_eur / nullif(earned_eur, 0) AS loss_ratio
FROM (SELECT *, coalesce(plan_type, 'none') AS plan, date_trunc('month', day)::DATE AS month
      FROM entries LEFT JOIN member_policies USING (member_id))
GROUP BY GROUPING SETS ((plan, month), (plan))
