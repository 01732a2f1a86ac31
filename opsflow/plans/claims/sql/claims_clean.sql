SELECT *,
       CASE WHEN claim_amount > 5000 THEN 'high' WHEN claim_amount > 1000 THEN 'medium' ELSE 'low' END
           AS amount_tier
FROM {{staged_claims}}
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY created_at_ts DESC NULLS LAST, claim_amount DESC, member_id DESC NULLS LAST,
             status DESC NULLS LAST, description DESC NULLS LAST) = 1
