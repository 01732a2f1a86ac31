SELECT *
FROM (SELECT *,
             CASE WHEN NOT json_valid(line) THEN NULL WHEN json_type(line) = 'OBJECT' THEN line END AS doc
      FROM pod_logs)
WHERE doc IS NOT NULL
