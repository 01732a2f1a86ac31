WITH requests AS {{api_requests}},
live AS (SELECT * FROM cluster_objects WHERE deleted_at IS NULL),
held AS (
    SELECT b.uid, b.kind, b.namespace, b.subject, r.rule
    FROM (SELECT *, unnest(binding.subjects) AS subject
          FROM live WHERE kind IN ('RoleBinding', 'ClusterRoleBinding')) b
    JOIN (SELECT kind, namespace, name, unnest(rules) AS rule FROM live) r
      ON r.kind = b.binding.role_kind AND r.name = b.binding.role_name
    WHERE r.kind = 'ClusterRole' OR r.kind = 'Role' AND b.kind = 'RoleBinding' AND r.namespace = b.namespace
),
granted AS (
    SELECT q.event_id, min(h.uid) AS granted_by
    FROM requests q
    JOIN held h
      ON (h.kind = 'ClusterRoleBinding' OR h.namespace = q.namespace)
     AND CASE h.subject.kind
              WHEN 'User' THEN h.subject.name = q.principal
              WHEN 'Group' THEN list_contains(q.user_groups, h.subject.name)
              WHEN 'ServiceAccount'
              THEN q.principal = 'system:serviceaccount:' || h.subject.namespace || ':' || h.subject.name END
    WHERE q.api_group IS NOT NULL AND list_has_any(h.rule.api_groups, [q.api_group, '*'])
      AND q.resource IS NOT NULL AND list_has_any(h.rule.resources, [q.resource, '*'])
      AND q.verb IS NOT NULL AND list_has_any(h.rule.verbs, [q.verb, '*'])
    GROUP BY q.event_id
)
SELECT event_id, principal, namespace, resource, verb, granted_by IS NOT NULL AS allowed, granted_by
FROM requests LEFT JOIN granted USING (event_id)
