SELECT DISTINCT event_id, ts, runtime.pod, runtime.kind, runtime.proc_name,
       CASE WHEN runtime.kind = 'ptrace' THEN 'kill'
            WHEN runtime.kind = 'exec'
             AND regexp_full_match(runtime.exe_path, '(/usr)?/bin/(sh|bash|zsh)|/bin/dash') THEN 'kill'
            WHEN runtime.kind IN ('open_read', 'open_write')
             AND regexp_full_match(runtime.file_path,
                     '(?s)/etc/(passwd|shadow)|/run/secrets/kubernetes\.io.*|/proc.*/environ')
            THEN 'observe'
            ELSE 'none' END AS action
FROM security_events
WHERE namespace = 'claims-app' AND runtime IS NOT NULL
