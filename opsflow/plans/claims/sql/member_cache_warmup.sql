WITH active AS (
    SELECT member_id, count(*) AS recent_claims
    FROM raw_claims
    WHERE member_id IS NOT NULL AND created_at > TIMESTAMPTZ '2026-06-15 00:00:00+00'
    GROUP BY member_id
    ORDER BY recent_claims DESC, member_id
    LIMIT 1000
)
SELECT member_id,
       recent_claims,
       list(id ORDER BY position) AS claim_ids,
       '[' || string_agg(
           printf('{"id":%s,"member_id":%s,"amount":%s,"description":%s,"status":%s,"created_at":%s}',
                  coalesce(id::VARCHAR, 'null'),
                  to_json(member_id)::VARCHAR,
                  coalesce(amount::VARCHAR, 'null'),
                  coalesce(to_json(description)::VARCHAR, 'null'),
                  coalesce(to_json(status)::VARCHAR, 'null'),
                  coalesce(strftime(created_at, '"%Y-%m-%dT%H:%M:%S.%f+00:00"'), 'null')),
           ',' ORDER BY position) || ']' AS claims_json
FROM {{member_claim_history}} JOIN active USING (member_id)
WHERE list_name = 'all'
GROUP BY member_id, recent_claims
