-- Feedback counts by time label, source and detail per partner and instance, from 2024-01-31 12:00.
WITH report AS (
    WITH active AS (
        SELECT partner_name FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    fb AS (
        SELECT DISTINCT partner_name, doc FROM meta
        WHERE partner_name IN (SELECT partner_name FROM active) AND json_valid(doc)
          AND json_extract_string(doc, '$.type') = 'feedback'
    )
    SELECT partner_name,
           json_extract_string(doc, '$._id') AS uuid,
           json_extract_string(doc, '$.meta.user.name') AS username,
           TRY_CAST(regexp_replace(json_extract_string(doc, '$.meta.time'), '([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS reported,
           json_extract_string(doc, '$.meta.source') AS source,
           '<pre>' || coalesce(json_extract_string(doc, '$.info.message'), json_extract_string(doc, '$.info'), '') || '</pre>' AS detail
    FROM fb
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
),
labelled AS (
    SELECT partner_name, source, detail,
           strftime(reported, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN rtrim(strftime(reported, '%f'), '0') <> '' THEN '.' || rtrim(strftime(reported, '%f'), '0') ELSE '' END
           AS reported
    FROM report WHERE reported >= TIMESTAMP '2024-01-31 12:00:00'
)
SELECT l.partner_name, g.instance, l.reported, l.source, l.detail, count(*) AS source_count
FROM labelled l JOIN registry g USING (partner_name)
GROUP BY ALL
