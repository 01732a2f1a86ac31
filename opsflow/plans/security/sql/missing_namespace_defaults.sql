WITH live AS {{live_objects}},
expected(namespace, kind, name, subject_group) AS (
    SELECT name, 'NetworkPolicy', 'default-deny-all', NULL
    FROM live WHERE kind = 'Namespace' AND tags['enforce-netpol'] = 'true'
    UNION ALL
    SELECT name, 'RoleBinding', 'developer-view', tags['team'] || '-developers'
    FROM live WHERE kind = 'Namespace' AND tags['team'] <> ''
)
SELECT * FROM expected ANTI JOIN live USING (namespace, kind, name)
