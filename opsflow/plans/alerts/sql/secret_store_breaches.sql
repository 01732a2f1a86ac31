WITH grid AS (
    SELECT make_timestamptz(unnest(generate_series(
               (epoch_us(min(ts)) + 29999999) // 30000000 * 30000000, epoch_us(max(ts)), 30000000
           ))) AS tick
    FROM metric_samples
),
holding AS (
    SELECT *
    FROM {{infrastructure_gauge_breaches}}
    WHERE rule IN ('store_sealed', 'lease_count', 'no_leader')
    UNION ALL
    SELECT 'store_down', 'critical', 2, '', tick, 1
    FROM grid
    WHERE tick NOT IN (SELECT tick FROM {{current_values}} WHERE metric = 'vault_core_unsealed')
    UNION ALL
    SELECT 'store_errors', 'warning', 5, '', tick,
           sum(rate) FILTER (tags['status'] = 'error') / nullif(sum(rate), 0) AS share
    FROM {{five_minute_rates}}
    WHERE metric = 'vault_core_handle_request_count'
    GROUP BY tick
    HAVING share > 0.05
)
SELECT * FROM holding
