-- Distinct documents that are JSON objects, with id, type (purge logs by id prefix) and the UTC
-- day of the document's own time.
WITH d AS (
    SELECT DISTINCT partner_name, doc FROM docs
),
o AS (
    SELECT partner_name, doc,
           json_extract_string(doc, '$._id') AS doc_id,
           CASE WHEN starts_with(json_extract_string(doc, '$._id'), 'purgelog:') THEN 'purgelog'
                ELSE json_extract_string(doc, '$.type') END AS doc_type
    FROM d WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
)
SELECT partner_name, doc_id, doc_type,
       CASE doc_type
         WHEN 'data_record' THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(doc, '$.reported_date') AS BIGINT) / 86400000) AS INTEGER)
         WHEN 'task' THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(doc, '$.authoredOn') AS BIGINT) / 86400000) AS INTEGER)
         WHEN 'purgelog' THEN CAST(CAST(TRY_CAST(json_extract_string(doc, '$.date') AS TIMESTAMPTZ) AS TIMESTAMP) AS DATE)
       END AS day,
       doc
FROM o
