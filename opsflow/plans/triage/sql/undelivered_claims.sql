SELECT claim_id, count(*) AS submissions, min(received_at) AS first_received_at
FROM {{submitted_events}} e
WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM decisions d WHERE d.claim_id = e.claim_id)
GROUP BY claim_id
