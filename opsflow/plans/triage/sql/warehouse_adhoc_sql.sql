SELECT claim_type, decision, count(*) AS decisions,
       sum(amount_eur)::DECIMAL(20, 2) AS amount_eur, sum(cost)::DECIMAL(34, 6) AS model_cost_usd
FROM {{priced_decisions}} JOIN triage_claims USING (claim_id)
GROUP BY claim_type, decision
