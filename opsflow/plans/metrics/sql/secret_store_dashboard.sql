WITH gauges AS (
    SELECT tick,
           sum(value) FILTER (metric = 'vault_core_unsealed') AS unsealed,
           max(value) FILTER (metric = 'vault_expire_num_leases') AS leases,
           max(value) FILTER (metric = 'vault_token_count') AS tokens,
           max(value) FILTER (metric = 'vault_raft_leader_lastContact_mean') AS leader_contact_ms
    FROM {{current_values}}
    WHERE metric IN ('vault_core_unsealed', 'vault_expire_num_leases', 'vault_token_count',
                     'vault_raft_leader_lastContact_mean')
    GROUP BY tick
),
traffic AS (
    SELECT tick, sum(rate) AS request_rate,
           100 * (sum(rate) FILTER (tags['status'] = 'error') / nullif(sum(rate), 0)) AS error_pct
    FROM {{five_minute_rates}}
    WHERE metric = 'vault_core_handle_request_count'
    GROUP BY tick
)
SELECT tick, unsealed AS unsealed_nodes, leases, tokens, leader_contact_ms,
       request_rate, error_pct,
       CASE WHEN leases >= 10000 THEN 'red' WHEN leases >= 5000 THEN 'yellow'
            WHEN leases < 5000 THEN 'green' END AS lease_band,
       CASE WHEN error_pct >= 5 THEN 'red' WHEN error_pct >= 1 THEN 'yellow'
            WHEN error_pct < 1 THEN 'green' END AS error_band
FROM gauges FULL JOIN traffic USING (tick)
