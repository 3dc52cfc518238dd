-- Users on outdated browsers per instance.
-- Built on the outdated_browsers statement (default as_of 2024-04-30 12:00 UTC).
WITH report AS (
    WITH active AS (
        SELECT partner_name FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    latest AS (
        SELECT *, row_number() OVER (
            PARTITION BY partner_name, user_name
            ORDER BY period_start DESC, telemetry_doc_id DESC NULLS LAST, device_id DESC NULLS LAST,
                     user_agent DESC NULLS LAST, storage_free DESC NULLS LAST) AS rn
        FROM devices WHERE partner_name IN (SELECT partner_name FROM active)
    ),
    unknown_app AS (
        SELECT DISTINCT partner_name, json_extract_string(doc, '$._id') AS telemetry_doc_id
        FROM meta
        WHERE json_valid(doc) AND json_extract_string(doc, '$.metadata.versions.app') = 'unknown'
    ),
    v AS (
        SELECT l.partner_name, l.user_name,
               TRY_CAST(regexp_extract(l.user_agent, 'Chrome/([0-9]{2,3})', 1) AS INTEGER) AS chrome_version,
               CASE WHEN u.telemetry_doc_id IS NOT NULL THEN 71 ELSE 52 END AS required_chrome_version
        FROM latest l LEFT JOIN unknown_app u USING (partner_name, telemetry_doc_id)
        WHERE l.rn = 1
    )
    SELECT * FROM v WHERE chrome_version < required_chrome_version
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT r.partner_name, g.instance, r.user_name, r.required_chrome_version, r.chrome_version
FROM report r JOIN registry g USING (partner_name)
