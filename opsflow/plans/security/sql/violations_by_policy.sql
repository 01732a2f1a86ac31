SELECT policy,
       count(*) AS violations,
       (sum(count(*)) OVER ())::BIGINT AS total_violations,
       row_number() OVER (ORDER BY count(*) DESC, policy NULLS LAST)::INT AS position
FROM {{reported_violations}}
GROUP BY policy
