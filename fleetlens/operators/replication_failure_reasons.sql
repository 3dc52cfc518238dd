-- Main-database replication failures by full reason metric per active tenant, periods from 2024-03-02.
WITH active AS (
    SELECT partner_name, min(partner_short_name) AS partner_short_name
    FROM tenants WHERE status = 'Active' GROUP BY partner_name
),
m AS (
    SELECT DISTINCT * FROM metrics
    WHERE partner_name IN (SELECT partner_name FROM active)
      AND period_start >= DATE '2024-03-02' AND metric LIKE 'replication:core:%:failure:reason:%'
)
SELECT m.partner_name, a.partner_short_name, metric, CAST(sum(count) AS BIGINT) AS count
FROM m JOIN active a USING (partner_name)
GROUP BY ALL
