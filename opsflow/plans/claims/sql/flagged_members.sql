SELECT * FROM {{fraud_signals}} WHERE is_flagged ORDER BY member_id NULLS LAST LIMIT 10
