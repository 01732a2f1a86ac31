-- Everything but the forecast.
WITH attributed AS (
    SELECT e.employer_id, c.claim_date, c.amount_eur
    FROM triage_claims c
    LEFT JOIN enrolments e ON e.member_id = c.member_id
     AND c.claim_date BETWEEN e.start_date AND coalesce(e.end_date, DATE '9999-12-31')
    WHERE c.amount_eur > 0
    QUALIFY row_number() OVER (PARTITION BY c.claim_id ORDER BY e.start_date DESC, e.enrolment_id DESC) = 1
)
SELECT coalesce(a.employer_id, e.employer_id) AS employer_id, e.segment,
       count(amount_eur) AS claims, coalesce(sum(amount_eur), 0) AS total_eur,
       coalesce(sum(amount_eur) FILTER (claim_date BETWEEN '2026-06-17' AND '2026-07-14'), 0) AS actual_eur
FROM attributed a FULL JOIN employers e ON e.employer_id = a.employer_id
GROUP BY 1, 2
