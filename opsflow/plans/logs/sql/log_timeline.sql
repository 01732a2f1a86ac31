SELECT row_number() OVER (ORDER BY ts, pod, entry) AS position, *
FROM (SELECT ts,
             pod,
             if(json_type(doc, '$.time') = 'VARCHAR', doc ->> '$.time', '')
                 || ' [' || if(json_type(doc, '$.level') = 'VARCHAR', doc ->> '$.level', '')
                 || '] ' || if(json_type(doc, '$.message') = 'VARCHAR', doc ->> '$.message', '') AS entry
      FROM {{json_log_lines}}
      WHERE namespace = 'default' AND app = 'backend'
        AND ts >= TIMESTAMPTZ '2026-07-14 22:00:00+00' AND ts < TIMESTAMPTZ '2026-07-15 00:00:00+00')
