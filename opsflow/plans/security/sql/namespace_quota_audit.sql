WITH stated AS (
    SELECT uid, namespace, created_at, deleted_at, unnest([
        {resource: 'requests.cpu', quota: 4, texts: [c.cpu_request FOR c IN pod.containers]},
        {resource: 'limits.cpu', quota: 8, texts: [c.cpu_limit FOR c IN pod.containers]},
        {resource: 'requests.memory', quota: 8589934592, texts: [c.memory_request FOR c IN pod.containers]},
        {resource: 'limits.memory', quota: 17179869184, texts: [c.memory_limit FOR c IN pod.containers]},
        {resource: 'count/pods', quota: 20, texts: ['1']}
    ], max_depth := 2)
    FROM cluster_objects
    WHERE kind = 'Pod'
),
-- Amounts are in billionths.
pods AS (
    SELECT * EXCLUDE (texts), coalesce(list_sum([
               (TRY_CAST(regexp_extract(t, '^([0-9]+\.?[0-9]*|\.[0-9]+)[A-Za-z]*$', 1) AS DECIMAL(24, 6))
                * 1000000)::HUGEINT
               * MAP {'m': 1, '': 1e3, 'k': 1e6, 'M': 1e9, 'G': 1e12, 'T': 1e15, 'Ki': 1e3 * 2 ** 10,
                      'Mi': 1e3 * 2 ** 20, 'Gi': 1e3 * 2 ** 30, 'Ti': 1e3 * 2 ** 40
                 }[regexp_extract(t, '[A-Za-z]*$')]::HUGEINT
               FOR t IN texts]), 0) AS amount
    FROM stated
),
-- Use rises only when a pod is created.
at_creation AS (
    SELECT a.*, coalesce(sum(b.amount), 0) AS used
    FROM pods a
    LEFT JOIN pods b ON b.namespace IS NOT DISTINCT FROM a.namespace AND b.resource = a.resource
     AND b.created_at <= a.created_at AND a.created_at < coalesce(b.deleted_at, 'infinity')
    GROUP BY ALL
)
SELECT namespace, resource, quota::DOUBLE AS quota,
       coalesce(sum(amount) FILTER (deleted_at IS NULL), 0) / 1e9 AS live_use,
       max(used) / 1e9 AS peak_use,
       min(created_at) FILTER (used > at_creation.quota::HUGEINT * 1000000000) AS first_exceeded_at
FROM at_creation
GROUP BY namespace, resource, at_creation.quota
