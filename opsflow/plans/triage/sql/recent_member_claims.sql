SELECT *,
       row_number() OVER (PARTITION BY member_id ORDER BY claim_date DESC, claim_id) AS position
FROM triage_claims
QUALIFY position <= 10
