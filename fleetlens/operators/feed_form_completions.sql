-- Form load and save counts per partner and instance.
-- Built on the form_completions statement (default as_of 2024-04-30 12:00 UTC).
WITH report AS (
    WITH active AS (
        SELECT partner_name, min(partner_short_name) AS partner_short_name
        FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    m AS (
        SELECT DISTINCT * FROM metrics
        WHERE partner_name IN (SELECT partner_name FROM active)
          AND period_start >= DATE '2024-03-02'
          AND metric LIKE 'enketo:%' AND metric LIKE '%:add:%'
    )
    SELECT m.partner_name, a.partner_short_name, split_part(metric, ':', 3) AS form_name,
           CAST(coalesce(sum(count) FILTER (WHERE metric LIKE '%:render'), 0) AS BIGINT) AS load_count,
           CAST(coalesce(sum(count) FILTER (WHERE metric LIKE '%:save'), 0) AS BIGINT) AS complete_count
    FROM m JOIN active a USING (partner_name)
    GROUP BY ALL
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT r.partner_name, g.instance, r.form_name, r.load_count, r.complete_count
FROM report r JOIN registry g USING (partner_name)
