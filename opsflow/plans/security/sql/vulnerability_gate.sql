WITH latest AS (
    SELECT uid, scan.*
    FROM cluster_objects
    WHERE kind = 'VulnerabilityReport' AND deleted_at IS NULL AND scan.image IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scan.image ORDER BY created_at DESC, uid DESC) = 1
),
fixable AS (
    SELECT DISTINCT uid, f.finding_id, f.package, f.severity
    FROM (SELECT uid, unnest(findings) AS f FROM latest)
    WHERE f.fixed_version <> ''
)
SELECT image, uid AS report_uid,
       count(*) FILTER (severity = 'CRITICAL') AS fixable_critical,
       count(*) FILTER (severity = 'HIGH') AS fixable_high,
       fixable_critical = 0 AND fixable_high = 0 AS passed
FROM latest LEFT JOIN fixable USING (uid)
GROUP BY image, uid
