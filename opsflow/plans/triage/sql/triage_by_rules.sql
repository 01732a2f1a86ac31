SELECT claim_id,
       member_id,
       CASE reason WHEN 'covered' THEN 'approve' WHEN 'not_covered' THEN 'reject' ELSE 'review' END
           AS decision,
       reason
FROM {{rule_decisions}}
WHERE status = 'pending'
