SELECT event_id,
       CASE WHEN api_group = '' AND resource = 'secrets'
             AND verb IN ('get', 'list', 'watch', 'create', 'update', 'patch', 'delete') THEN 1
            WHEN api_group = '' AND resource IN ('pods/exec', 'pods/attach', 'pods/portforward') THEN 2
            WHEN api_group = 'rbac.authorization.k8s.io'
             AND resource IN ('roles', 'rolebindings', 'clusterroles', 'clusterrolebindings') THEN 3
            WHEN api_group = '' AND resource IN ('configmaps', 'serviceaccounts')
             AND verb IN ('create', 'update', 'patch', 'delete') THEN 4
            WHEN principal IN ('system:kube-proxy', 'system:node') AND verb IN ('get', 'list', 'watch') THEN 5
            WHEN list_contains(user_groups, 'system:nodes') AND verb IN ('get', 'list', 'watch') THEN 6
            WHEN stage = 'RequestReceived' THEN 7
            ELSE 8 END AS rule_number,
       ['RequestResponse', 'Metadata', 'RequestResponse', 'Request', 'None', 'None', 'None', 'Metadata']
           [rule_number] AS level
FROM {{api_requests}}
