-- Values of tenant tables that refer to nothing, with the rows that hold them.
WITH active AS (SELECT DISTINCT partner_name FROM tenants WHERE status = 'Active'),
stored AS (
    SELECT partner_name, doc->>'$.type' AS type, doc->>'$.doc_id' AS doc_id, doc->>'$.contact_id' AS contact_id
    FROM docs WHERE json_valid(doc)
),
referring AS (
    SELECT partner_name, 'forms.uuid' AS reference, uuid AS value FROM (SELECT DISTINCT * FROM forms)
    UNION ALL SELECT partner_name, 'forms.chw', chw FROM (SELECT DISTINCT * FROM forms)
    UNION ALL SELECT partner_name, 'devices.telemetry_doc_id', telemetry_doc_id FROM (SELECT DISTINCT * FROM devices)
    UNION ALL SELECT partner_name, 'tenants.partner_name', partner_name FROM active
),
targets AS (
    SELECT partner_name, 'forms.uuid' AS reference, doc_id AS value FROM stored WHERE type = 'info'
    UNION SELECT partner_name, 'forms.chw', contact_id FROM stored WHERE type = 'user-settings'
    UNION SELECT partner_name, 'devices.telemetry_doc_id', doc->>'$._id' FROM meta WHERE json_valid(doc)
    UNION SELECT partner_name, 'tenants.partner_name', partner_name FROM urls
)
SELECT r.partner_name, r.reference, r.value, count(*) AS referring_rows
FROM referring r JOIN active USING (partner_name)
WHERE r.value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM targets t WHERE t.partner_name = r.partner_name AND t.reference = r.reference AND t.value = r.value)
GROUP BY ALL
