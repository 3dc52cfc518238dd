-- Workers last synced 2024-03-02 to 2024-03-31 (30 to 60 days before as_of), per instance.
-- Built on the worker_last_sync statement (default as_of 2024-04-30 12:00 UTC).
WITH report AS (
    WITH active AS (
        SELECT partner_name FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    docs_once AS (
        SELECT DISTINCT partner_name, doc FROM docs
        WHERE partner_name IN (SELECT partner_name FROM active) AND json_valid(doc)
    ),
    info AS (
        SELECT partner_name, json_extract_string(doc, '$.doc_id') AS uuid,
               json_extract_string(doc, '$.latest_replication_date') AS lrd
        FROM docs_once WHERE json_extract_string(doc, '$.type') = 'info'
    ),
    users AS (
        SELECT partner_name, json_extract_string(doc, '$.contact_id') AS chw,
               json_extract_string(doc, '$.name') AS chw_username
        FROM docs_once WHERE json_extract_string(doc, '$.type') = 'user-settings'
    ),
    synced AS (
        SELECT f.partner_name, f.chw AS chw_id, u.chw_username, max(i.lrd) AS lrd
        FROM forms f
        JOIN info i ON i.partner_name = f.partner_name AND i.uuid = f.uuid
        JOIN users u ON u.partner_name = f.partner_name AND u.chw = f.chw
        WHERE f.partner_name IN (SELECT partner_name FROM active)
          AND i.lrd IS NOT NULL AND i.lrd <> 'unknown'
        GROUP BY ALL
    )
    SELECT partner_name, chw_id, chw_username, TRY_CAST(left(lrd, 10) AS DATE) AS last_sync,
           CAST(date_diff('day', TRY_CAST(left(lrd, 10) AS DATE), DATE '2024-04-30') AS INTEGER) AS days_since_last_sync
    FROM synced
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT DISTINCT r.partner_name, g.instance, r.chw_id, r.chw_username, strftime(r.last_sync, '%Y-%m-%d') AS last_sync, r.days_since_last_sync
FROM report r JOIN registry g USING (partner_name)
WHERE r.last_sync BETWEEN DATE '2024-03-02' AND DATE '2024-03-31'
