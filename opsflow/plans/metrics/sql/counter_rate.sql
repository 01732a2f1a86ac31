SELECT metric, labels AS series, tick, increase, rate
FROM {{five_minute_rates}}
WHERE ends_with(metric, '_total')
