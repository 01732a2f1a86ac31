WITH joined AS (
    SELECT c.claim_id, w.outcome, w.tokens_in, w.tokens_out, w.latency,
           a.decision AS said, a.confidence AS sure, a.reason AS why, a.error AS fault,
           a.decision <> 'review' AND a.confidence < 0.75 AS gated,
           coalesce(w.outcome = 'tripped', false) AS tripped
    FROM triage_claims c
    LEFT JOIN {{walked_turns}} w ON w.claim_id = c.claim_id
    LEFT JOIN {{parse_model_decisions}} a ON a.claim_id = w.claim_id AND a.turn = w.turn
    WHERE c.status = 'pending'
)
SELECT claim_id,
       CASE WHEN tripped OR gated THEN 'review' ELSE said END AS decision,
       CASE WHEN tripped THEN '0' ELSE sure::VARCHAR END::DECIMAL(4, 3) AS confidence,
       CASE WHEN tripped THEN 'circuit breaker trip — routed to manual review'
            WHEN gated THEN '[confidence gate] original=' || said || ' — ' || why
            ELSE why END AS reason,
       CASE WHEN outcome IS NULL OR outcome = 'unfinished' THEN 'no_answer' ELSE fault END AS error,
       CASE WHEN tripped THEN 0 ELSE coalesce(tokens_in, 0) END AS input_tokens,
       CASE WHEN tripped THEN 0 ELSE coalesce(tokens_out, 0) END AS output_tokens,
       CASE WHEN tripped THEN 0 ELSE coalesce(latency, 0) END AS latency_ms,
       (input_tokens * 0.000003 + output_tokens * 0.000015)::DECIMAL(24, 6) AS cost_usd
FROM joined
