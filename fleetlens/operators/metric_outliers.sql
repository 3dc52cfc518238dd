-- Tenants whose mean telemetry value lies over five median deviations from the fleet's median.
WITH tenant_values AS (
    SELECT partner_name, period_start AS day, metric, sum(total) / sum(n) AS value
    FROM (SELECT DISTINCT partner_name, period_start, metric, count AS n, sum AS total FROM metrics WHERE count > 0 AND isfinite(sum))
    WHERE partner_name IN (SELECT partner_name FROM tenants WHERE status = 'Active')
    GROUP BY ALL
),
centred AS (SELECT *, median(value) OVER w AS median, count(*) OVER w AS tenants FROM tenant_values WINDOW w AS (PARTITION BY day, metric)),
measured AS (
    SELECT *, CASE WHEN abs(value - median) >= abs(median) * 1e-9 THEN abs(value - median) ELSE 0 END AS distance FROM centred
),
scaled AS (SELECT *, median(distance) OVER (PARTITION BY day, metric) AS deviation FROM measured)
SELECT partner_name, day, metric, value, median, deviation, tenants FROM scaled WHERE distance > 5 * deviation
