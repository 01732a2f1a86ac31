SELECT *,
       list_filter(
           [CASE WHEN id IS NULL THEN 'id_not_null' END,
            CASE WHEN member_id IS NULL THEN 'member_not_null' END,
            CASE WHEN amount IS NULL THEN 'amount_not_null' END,
            CASE WHEN amount <= 0 THEN 'amount_positive' END,
            CASE WHEN lower(status) NOT IN ('pending', 'approved', 'rejected', 'under_review')
                 THEN 'status_accepted' END],
           lambda name: name IS NOT NULL) AS failed_checks
FROM raw_claims
WHERE len(failed_checks) > 0
