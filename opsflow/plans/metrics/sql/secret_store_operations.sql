SELECT coalesce(tags['operation'], '') AS operation, tick, sum(rate) AS request_rate
FROM {{five_minute_rates}}
WHERE metric = 'vault_core_handle_request_count'
GROUP BY ALL
