-- Feedback documents of active tenants, one row each, with a <pre> detail.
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
