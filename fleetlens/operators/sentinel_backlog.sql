-- Sentinel backlog per instance and reported day, from the day's first snapshot.
WITH m AS (
    SELECT id, url_id,
           TRY_CAST(CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.date.current') END AS BIGINT) AS ms,
           CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.sentinel.backlog') END AS backlog,
           CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.version.app') END AS app
    FROM snapshots WHERE doctype = 'monitoring'
),
d AS (SELECT *, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS reported FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY url_id, reported ORDER BY ms NULLS LAST, id) AS rn FROM d)
SELECT r.url_id, coalesce(u.partner_name, u.url) AS partner_name, r.reported,
       CASE WHEN regexp_matches(coalesce(app, ''), '^[0-9]*\.[0-9]*\.[0-9]*$')
                 AND list_transform(string_split(app, '.'), lambda x: TRY_CAST(x AS INTEGER)) < [3, 12, 0]
            THEN NULL ELSE TRY_CAST(backlog AS BIGINT) END AS sentinel_backlog
FROM r JOIN urls u ON u.id = r.url_id
WHERE rn = 1
