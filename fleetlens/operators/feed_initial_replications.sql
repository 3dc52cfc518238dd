-- Days with device telemetry rows per partner and instance.
-- Built on the initial_replications statement (default as_of 2024-04-30 12:00 UTC).
WITH report AS (
    WITH active AS (
        SELECT partner_name FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    spine AS (
        SELECT partner_name, CAST(d AS DATE) AS date
        FROM active, generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) AS g(d)
    ),
    daily AS (
        SELECT partner_name, period_start AS date, count(*) AS n
        FROM (SELECT DISTINCT * FROM devices
              WHERE partner_name IN (SELECT partner_name FROM active) AND device_id IS NOT NULL)
        GROUP BY ALL
    )
    SELECT s.partner_name, s.date, CAST(coalesce(d.n, 0) AS BIGINT) AS count_initial_replications
    FROM spine s LEFT JOIN daily d USING (partner_name, date)
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT r.partner_name, g.instance, strftime(r.date, '%Y-%m-%d') AS date, r.count_initial_replications
FROM report r JOIN registry g USING (partner_name)
WHERE r.count_initial_replications > 0
