-- Health workers who synced per tenant and month, and how many are new, back or gone.
WITH active AS (SELECT DISTINCT partner_name FROM tenants WHERE status = 'Active'),
parsed AS (
    SELECT partner_name, doc->>'$.type' AS type, doc->>'$.doc_id' AS uuid, doc->>'$.contact_id' AS chw,
           TRY_CAST(regexp_extract(doc->>'$.latest_replication_date', '^\d{4}-\d{2}-\d{2}') AS DATE) AS day
    FROM docs JOIN active USING (partner_name) WHERE json_valid(doc)
),
synced AS (
    SELECT DISTINCT f.partner_name, f.chw, CAST(date_trunc('month', i.day) AS DATE) AS month
    FROM forms f JOIN parsed i ON i.partner_name = f.partner_name AND i.uuid = f.uuid AND i.type = 'info'
    WHERE i.day IS NOT NULL AND EXISTS (
        SELECT 1 FROM parsed u WHERE u.type = 'user-settings' AND u.partner_name = f.partner_name AND u.chw = f.chw)
),
calendar AS (
    SELECT partner_name, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM synced GROUP BY partner_name
),
-- Each worker's state in each month of the tenant.
states AS (
    SELECT c.partner_name, c.month, w.chw, bool_or(s.month = c.month) AS now,
           bool_or(s.month = c.month - INTERVAL 1 MONTH) AS previous, bool_or(s.month < c.month) AS earlier
    FROM calendar c JOIN (SELECT DISTINCT partner_name, chw FROM synced) w USING (partner_name)
    JOIN synced s ON s.partner_name = w.partner_name AND s.chw = w.chw
    GROUP BY ALL
)
SELECT partner_name, month, count(*) FILTER (now) AS active_workers, count(*) FILTER (now AND NOT earlier) AS new_workers,
       count(*) FILTER (now AND earlier AND NOT previous) AS returned_workers,
       count(*) FILTER (previous AND NOT now) AS lapsed_workers
FROM states GROUP BY ALL
