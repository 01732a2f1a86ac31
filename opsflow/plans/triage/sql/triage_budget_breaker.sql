SELECT claim_id, outcome, turns_made, tokens_in + tokens_out AS spent_tokens,
       CASE WHEN outcome = 'tripped' THEN 0 ELSE spent_tokens END AS recorded_tokens
FROM {{walked_turns}}
