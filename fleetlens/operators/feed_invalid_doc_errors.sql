-- Daily validation-error counts by code per partner and instance, days from 2024-02-01.
-- Built on the invalid_doc_errors statement (default as_of 2024-04-30 12:00 UTC).
WITH report AS (
    WITH active AS (
        SELECT partner_name, min(partner_short_name) AS partner_short_name
        FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    docs_once AS (
        SELECT DISTINCT partner_name, doc FROM docs
        WHERE partner_name IN (SELECT partner_name FROM active) AND json_valid(doc)
    ),
    records AS (
        SELECT partner_name,
               DATE '1970-01-01' + CAST(floor(TRY_CAST(json_extract_string(doc, '$.reported_date') AS BIGINT) / 86400000) AS INTEGER) AS day,
               CAST(json_extract(doc, '$.errors') AS JSON[]) AS errors
        FROM docs_once
        WHERE json_extract_string(doc, '$.type') = 'data_record'
          AND json_extract(doc, '$._id') IS NOT NULL
          AND json_type(json_extract(doc, '$.errors')) = 'ARRAY'
          AND json_array_length(json_extract(doc, '$.errors')) >= 1
    ),
    errors AS (
        SELECT partner_name, day, json_extract_string(e, '$.code') AS code
        FROM records, unnest(errors) AS u(e)
        WHERE day >= DATE '2024-03-02'
    )
    SELECT e.partner_name, a.partner_short_name, code, day, count(code) AS count
    FROM errors e JOIN active a USING (partner_name)
    GROUP BY ALL
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT r.partner_name, g.instance, strftime(r.day, '%Y-%m-%d') AS day, r.code, r.count
FROM report r JOIN registry g USING (partner_name)
WHERE r.day >= DATE '2024-02-01'
