-- Snapshot rows that reports cannot use, with the first failing check.
WITH checked AS (
    SELECT s.id, s.url_id, s.doctype,
           CASE
             WHEN u.id IS NULL THEN 'unknown_url'
             WHEN s.doctype IS NULL OR s.doctype NOT IN ('monitoring', 'analysis', 'settings', 'datasource', 'error') THEN 'unknown_doctype'
             WHEN NOT json_valid(s.doc) THEN 'bad_json'
             WHEN s.doctype = 'datasource' AND json_type(s.doc) <> 'ARRAY' THEN 'bad_shape'
             WHEN s.doctype <> 'datasource' AND json_type(s.doc) <> 'OBJECT' THEN 'bad_shape'
             WHEN s.created IS NULL THEN 'no_created'
           END AS reason
    FROM snapshots s LEFT JOIN (SELECT DISTINCT id FROM urls) u ON u.id = s.url_id
)
SELECT id, url_id, doctype, reason FROM checked WHERE reason IS NOT NULL
