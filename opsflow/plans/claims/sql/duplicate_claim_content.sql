SELECT member_id, amount, description, status, created_at,
       count(DISTINCT id) AS id_count, min(id) AS first_id, max(id) AS last_id
FROM raw_claims
GROUP BY ALL
HAVING id_count > 1
