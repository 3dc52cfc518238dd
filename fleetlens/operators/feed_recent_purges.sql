-- The five newest purge runs per partner, ranked after the URL join, with their age in days
-- at midnight 2024-04-30 (rounded, halves away from zero).
WITH report AS (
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
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
),
ranked AS (
    SELECT r.*, g.instance,
           row_number() OVER (PARTITION BY r.partner_name
                              ORDER BY r.completion_date DESC NULLS LAST, r.doc_id ASC NULLS LAST, g.instance) AS rn
    FROM report r JOIN registry g USING (partner_name)
)
SELECT partner_name, instance, doc_id, completion_date,
       CAST(round((epoch(TIMESTAMP '2024-04-30 00:00:00') - epoch(completion_date)) / 86400.0) AS INTEGER) AS days,
       duration_minutes, skipped_contacts, error
FROM ranked WHERE rn <= 5
