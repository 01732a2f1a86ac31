SELECT claim_id, count(*) AS occurrences FROM {{staged_claims}} GROUP BY claim_id HAVING count(*) > 1
