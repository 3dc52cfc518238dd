-- Latest monitoring snapshot's version parts per registered instance.
WITH m AS (
    SELECT id, url_id, created,
           CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.version.app') END AS app
    FROM snapshots WHERE doctype = 'monitoring'
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY url_id ORDER BY created DESC NULLS FIRST, id DESC) AS rn FROM m
)
SELECT r.url_id, u.partner_name, r.created AS last_monitored,
       CASE WHEN regexp_matches(app, '^[0-9]*\.[0-9]*\.[0-9]*.*') THEN string_split(app, '.') END AS core_version
FROM r JOIN urls u ON u.id = r.url_id
WHERE rn = 1
