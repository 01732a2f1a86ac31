SELECT ts, namespace, pod, app, line,
       TRY_CAST(doc ->> '$.status' AS DOUBLE) AS status,
       CASE WHEN json_type(doc, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.duration_ms')::DOUBLE END AS duration_ms,
       doc ->> '$.method' AS method,
       doc ->> '$.path' AS path,
       CASE WHEN json_type(doc, '$.release') = 'VARCHAR' THEN doc ->> '$.release' END AS release
FROM {{json_log_lines}}
WHERE json_type(doc, '$.status') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
