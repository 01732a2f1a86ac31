-- The message's wording is left out.
WITH kernel AS (
    SELECT DISTINCT event_id, ts, namespace, runtime.*,
           namespace = 'claims-app' AND runtime.container IS NOT NULL AS inside,
           if(runtime.kind = 'open_read', runtime.file_path, NULL) AS path_read,
           coalesce(runtime.proc_name, '') AS process
    FROM security_events
),
tested AS (
    SELECT *, unnest([
        ('shell_spawned', 'CRITICAL',
         inside AND kind = 'exec' AND process IN ('sh', 'bash', 'zsh', 'dash', 'fish', 'tcsh', 'ksh')),
        ('ptrace_attempt', 'CRITICAL', inside AND kind = 'ptrace'),
        ('sensitive_read', 'ERROR',
         inside AND (path_read IN ('/etc/passwd', '/etc/shadow')
                     OR starts_with(path_read, '/run/secrets/kubernetes.io'))),
        ('environ_scraping', 'ERROR',
         inside AND regexp_full_match(path_read, '(?s)/proc/.*/environ')
                AND process NOT IN ('python3', 'gunicorn', 'node', 'java')),
        ('credential_access', 'WARNING',
         inside AND regexp_full_match(path_read, '(?s)/proc/.*/environ')
                AND process NOT IN ('python3', 'gunicorn', 'python')),
        ('unexpected_outbound', 'WARNING',
         container IS NOT NULL AND app = 'backend' AND kind = 'connect'
             AND coalesce(remote_port, -1) NOT IN (5432, 6379, 9090, 443, 80)),
        ('shadow_read', 'WARNING',
         path_read = '/etc/shadow' AND coalesce(namespace, '') NOT IN ('kube-system', 'kube-public'))
    ]) AS test
    FROM kernel
)
SELECT event_id, test[1] AS rule, test[2] AS priority, ts, namespace, pod FROM tested WHERE test[3]
