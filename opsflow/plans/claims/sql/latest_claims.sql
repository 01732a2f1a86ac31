SELECT row_number() OVER (
           ORDER BY created_at DESC NULLS LAST, id, member_id, amount, status, description
       )::INT AS position,
       *
FROM raw_claims
QUALIFY position <= 50
