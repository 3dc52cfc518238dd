-- Users with low device storage per instance (distinct rows).
-- Built on the low_disk_users statement (default as_of 2024-04-30 12:00 UTC).
WITH report AS (
    WITH active AS (
        SELECT partner_name FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    low AS (
        SELECT partner_name, user_name, period_start, TRY_CAST(storage_free AS BIGINT) // 1000000 AS mb
        FROM devices
        WHERE partner_name IN (SELECT partner_name FROM active)
          AND TRY_CAST(storage_free AS BIGINT) IS NOT NULL
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY partner_name, user_name ORDER BY period_start DESC, mb ASC) AS rn
        FROM low WHERE mb <= 250
    )
    SELECT partner_name, user_name, mb AS free_storage_mb FROM ranked WHERE rn = 1
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT DISTINCT r.partner_name, g.instance, r.user_name, r.free_storage_mb
FROM report r JOIN registry g USING (partner_name)
