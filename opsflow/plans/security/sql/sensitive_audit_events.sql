SELECT test[1] AS search_name, event_id, ts, principal, method_name, resource_name
FROM (SELECT *, unnest([('secret_reads', method_name LIKE '%secrets%get%'),
                        ('database_secret', contains(resource_name, 'secrets/database')),
                        ('role_binding_calls', contains(method_name, 'clusterrolebindings')),
                        ('pod_exec', method_name = 'io.k8s.core.v1.pods.exec.create')]) AS test
      FROM {{api_requests}}
      WHERE resource_type = 'k8s_cluster')
WHERE test[2]
