-- Data records, invalid records and feedback per partner and application version in force at their time.
WITH active AS (SELECT DISTINCT partner_name FROM tenants WHERE status = 'Active'),
records AS (
    SELECT partner_name, 'record' AS kind, make_timestamp(TRY_CAST(doc->>'$.reported_date' AS BIGINT) * 1000) AS at,
           coalesce(json_array_length(doc->'$.errors') > 0, false) AS invalid
    FROM (SELECT DISTINCT partner_name, doc FROM docs JOIN active USING (partner_name) WHERE json_valid(doc))
    WHERE doc->>'$.type' = 'data_record' AND doc->>'$._id' IS NOT NULL
),
said AS (
    SELECT partner_name, 'feedback' AS kind,
           TRY_CAST(regexp_replace(doc->>'$.meta.time', '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS at, false AS invalid
    FROM (SELECT DISTINCT partner_name, doc FROM meta JOIN active USING (partner_name) WHERE json_valid(doc))
    WHERE doc->>'$.type' = 'feedback'
),
items AS (SELECT row_number() OVER () AS item, * FROM (SELECT * FROM records UNION ALL SELECT * FROM said)),
versions AS (
    SELECT u.partner_name, s.created, s.id, s.doc->>'$.version.app' AS version
    FROM snapshots s JOIN urls u ON u.id = s.url_id
    WHERE s.doctype = 'monitoring' AND s.created IS NOT NULL AND json_valid(s.doc) AND s.doc->>'$.version.app' IS NOT NULL
),
spans AS (
    SELECT *, lead(created) OVER (PARTITION BY partner_name ORDER BY created, id) AS until FROM versions
)
SELECT i.partner_name, v.version, count(*) FILTER (kind = 'record') AS records,
       count(*) FILTER (kind = 'record' AND invalid) AS invalid_records, count(*) FILTER (kind = 'feedback') AS feedback
FROM items i LEFT JOIN spans v
  ON v.partner_name = i.partner_name AND v.created <= i.at AND (v.until IS NULL OR v.until > i.at)
GROUP BY ALL
