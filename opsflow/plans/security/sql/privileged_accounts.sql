SELECT DISTINCT uid, name AS binding_name, subject.namespace AS account_namespace,
       subject.name AS account_name, role_name,
       role_name IS NOT DISTINCT FROM 'cluster-admin' AS is_cluster_admin
FROM (SELECT uid, name, binding.role_name, unnest(binding.subjects) AS subject
      FROM cluster_objects
      WHERE kind = 'ClusterRoleBinding' AND deleted_at IS NULL)
WHERE subject.kind = 'ServiceAccount'
