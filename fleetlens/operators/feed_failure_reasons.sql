-- Replication failure reasons summed per partner, instance and full metric.
-- Built on the replication_failure_reasons statement (default as_of 2024-04-30 12:00 UTC).
WITH report AS (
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
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT r.partner_name, g.instance, r.metric AS failure_type, CAST(sum(r.count) AS BIGINT) AS count
FROM report r JOIN registry g USING (partner_name)
GROUP BY ALL
