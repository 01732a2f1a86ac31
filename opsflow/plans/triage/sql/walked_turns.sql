WITH running AS (
    SELECT claim_id, turn, stop_reason,
           (row_number() OVER so_far)::INT AS turns_made,
           (sum(input_tokens) OVER so_far)::BIGINT AS tokens_in,
           (sum(output_tokens) OVER so_far)::BIGINT AS tokens_out,
           (sum(latency_ms) OVER so_far)::BIGINT AS latency,
           lead(turn) OVER so_far IS NULL AS is_last
    FROM (SELECT DISTINCT * FROM triage_turns)
    WINDOW so_far AS (PARTITION BY claim_id ORDER BY turn)
)
SELECT *,
       CASE WHEN stop_reason = 'end_turn' THEN 'answered'
            WHEN turns_made >= 6 OR tokens_in + tokens_out > 8000 THEN 'tripped'
            WHEN is_last THEN 'unfinished' END AS outcome
FROM running
WHERE outcome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY turn) = 1
