SELECT member_id,
       list_name,
       row_number() OVER (
           PARTITION BY member_id, list_name
           ORDER BY created_at DESC NULLS LAST, id, amount, status, description)::INT AS position,
       id, amount, description, status, created_at
FROM (SELECT 'all' AS list_name, 100 AS places, * FROM raw_claims
      UNION ALL
      SELECT 'pending', 20, * FROM raw_claims WHERE status = 'pending')
WHERE member_id IS NOT NULL
QUALIFY position <= places
