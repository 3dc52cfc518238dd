-- Purge runs of active tenants completed after 2024-03-01 12:00 UTC.
WITH active AS (
    SELECT partner_name FROM tenants WHERE status = 'Active' GROUP BY partner_name
),
logs AS (
    SELECT DISTINCT partner_name, doc FROM docs
    WHERE partner_name IN (SELECT partner_name FROM active) AND json_valid(doc)
      AND starts_with(json_extract_string(doc, '$._id'), 'purgelog:')
),
t AS (
    SELECT partner_name, json_extract_string(doc, '$._id') AS doc_id,
           CAST(TRY_CAST(json_extract_string(doc, '$.date') AS TIMESTAMPTZ) AS TIMESTAMP) AS completion_date,
           CAST(round_even(TRY_CAST(json_extract_string(doc, '$.duration') AS DOUBLE) / 60000, 0) AS INTEGER) AS duration_minutes,
           CAST(json_extract(doc, '$.skipped_contacts') AS VARCHAR) AS skipped_contacts,
           json_extract_string(doc, '$.error') AS error
    FROM logs
)
SELECT * FROM t WHERE completion_date > TIMESTAMP '2024-03-01 12:00:00'
