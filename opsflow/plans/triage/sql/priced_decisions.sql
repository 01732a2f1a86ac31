SELECT *,
       coalesce(input_tokens, 0) * 0.000003 + coalesce(output_tokens, 0) * 0.000015 AS cost,
       decision = 'review' AND confidence = 0 AS tripped
FROM decisions
