-- Discrete 10/50/90th percentiles (smallest value with at least that share at or below it)
-- of mean editing time per form and active tenant, periods from 2024-03-02.
WITH active AS (
    SELECT partner_name FROM tenants WHERE status = 'Active' GROUP BY partner_name
),
m AS (
    SELECT DISTINCT * FROM metrics
    WHERE partner_name IN (SELECT partner_name FROM active)
      AND period_start >= DATE '2024-03-02'
      AND metric LIKE 'enketo:%' AND metric LIKE '%:add:%'
),
forms AS (SELECT DISTINCT partner_name, split_part(metric, ':', 3) AS form_name FROM m),
vals AS (
    SELECT partner_name, split_part(metric, ':', 3) AS form_name,
           coalesce(sum, 0) / CAST(count AS DOUBLE) AS x
    FROM m WHERE metric LIKE '%:user_edit_time' AND count <> 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY partner_name, form_name ORDER BY x) AS rk,
           count(*) OVER (PARTITION BY partner_name, form_name) AS n
    FROM vals
),
p AS (
    SELECT partner_name, form_name,
           min(x) FILTER (WHERE rk * 10 >= n) AS p10,
           min(x) FILTER (WHERE rk * 2 >= n) AS p50,
           min(x) FILTER (WHERE rk * 10 >= 9 * n) AS p90
    FROM ranked GROUP BY ALL
)
SELECT f.partner_name, f.form_name, p.p10, p.p50, p.p90
FROM forms f LEFT JOIN p USING (partner_name, form_name)
