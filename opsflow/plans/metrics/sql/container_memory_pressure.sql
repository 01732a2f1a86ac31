SELECT labels AS series, tick, u.value AS used_bytes, l.value AS limit_bytes,
       u.value / nullif(l.value, 0) AS used_share
FROM {{current_values}} u JOIN {{current_values}} l USING (labels, tick)
WHERE u.metric = 'container_memory_working_set_bytes'
  AND l.metric = 'container_spec_memory_limit_bytes'
  AND u.tags['container'] <> ''
