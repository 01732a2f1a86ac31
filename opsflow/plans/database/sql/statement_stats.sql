SELECT namespace,
       -- Words are matched as well and put back, which keeps the digits inside names.
       regexp_replace(
           regexp_replace(
               regexp_replace(doc ->> '$.query', '''(?:[^'']|'''')*''', '?', 'g'),
               '([A-Za-z_$][A-Za-z0-9_$]*)|([0-9]+(?:\.[0-9]+)?)', '\1' || chr(1) || '\2' || chr(2), 'g'),
           '\x01[0-9.]+\x02', '?', 'g').replace(chr(1) || chr(2), '') AS statement,
       count(*) AS calls,
       sum(if(json_type(doc, '$.rows') IN ('BIGINT', 'UBIGINT'), (doc ->> '$.rows')::BIGINT, 0))::BIGINT
           AS row_count,
       sum(ms) AS total_ms, avg(ms) AS mean_ms, min(ms) AS min_ms, max(ms) AS max_ms,
       stddev_pop(ms) AS stddev_ms
FROM (SELECT *, TRY_CAST(doc ->> '$.exec_ms' AS DOUBLE) AS ms FROM {{json_log_lines}})
WHERE json_type(doc, '$.query') = 'VARCHAR'
  AND json_type(doc, '$.exec_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY namespace, statement
