-- Replication outcome counts per period and instance, periods from 2024-02-01.
-- Built on the replication_by_status statement (default as_of 2024-04-30 12:00 UTC).
WITH report AS (
    WITH active AS (
        SELECT partner_name, min(partner_short_name) AS partner_short_name
        FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    m AS (
        SELECT DISTINCT * FROM metrics
        WHERE partner_name IN (SELECT partner_name FROM active)
          AND period_start >= DATE '2024-03-02' AND metric LIKE 'replication:%'
    )
    SELECT m.partner_name, a.partner_short_name, period_start,
           CAST(coalesce(sum(count) FILTER (WHERE metric LIKE '%:core:%:success'), 0) AS BIGINT) AS replication_success_count,
           CAST(coalesce(sum(count) FILTER (WHERE metric LIKE '%:core:%:failure'), 0) AS BIGINT) AS replication_failure_count,
           CAST(coalesce(sum(count) FILTER (WHERE metric LIKE '%:core:%:denied'), 0) AS BIGINT) AS replication_denied_count,
           CAST(coalesce(sum(count) FILTER (WHERE metric LIKE '%:failure:reason:error'), 0) AS BIGINT) AS replication_error_count
    FROM m JOIN active a USING (partner_name)
    GROUP BY ALL
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT r.partner_name, g.instance, strftime(r.period_start, '%Y-%m-%d') AS period_start,
       r.replication_success_count, r.replication_failure_count, r.replication_denied_count, r.replication_error_count
FROM report r JOIN registry g USING (partner_name)
WHERE r.period_start >= DATE '2024-02-01'
