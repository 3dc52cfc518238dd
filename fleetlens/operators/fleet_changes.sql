-- Per instance and month: settings deployments and form changes (revision numbers rising over
-- the previous numeric value) and whether the version rose over the previous parsed version.
WITH d AS (
    SELECT id, url_id, created, doctype, CASE WHEN json_valid(doc) THEN doc END AS doc,
           CAST(date_trunc('month', created) AS DATE) AS month
    FROM snapshots WHERE created IS NOT NULL AND doctype IN ('analysis', 'monitoring')
),
a AS (
    SELECT url_id, created, id, month,
           CASE WHEN json_type(doc, '$.appSettingRevs') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(doc, '$.appSettingRevs') AS DOUBLE) END AS app_revs,
           CASE WHEN json_type(doc, '$.formRevs') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(doc, '$.formRevs') AS DOUBLE) END AS form_revs
    FROM d WHERE doctype = 'analysis'
),
a2 AS (
    SELECT url_id, month,
           CAST(coalesce(app_revs > last_value(app_revs IGNORE NULLS) OVER w, false) AS INTEGER) AS dep,
           CAST(coalesce(form_revs > last_value(form_revs IGNORE NULLS) OVER w, false) AS INTEGER) AS fc,
           false AS up
    FROM a
    WINDOW w AS (PARTITION BY url_id ORDER BY created, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
v AS (
    SELECT url_id, created, id, month, json_extract_string(doc, '$.version.app') AS app FROM d WHERE doctype = 'monitoring'
),
m AS (
    SELECT url_id, created, id, month,
           CASE WHEN regexp_matches(app, '^[0-9]') THEN [
               coalesce(TRY_CAST(regexp_extract(split_part(app, '.', 1), '^[0-9]+') AS BIGINT), 0),
               coalesce(TRY_CAST(regexp_extract(split_part(app, '.', 2), '^[0-9]+') AS BIGINT), 0),
               coalesce(TRY_CAST(regexp_extract(split_part(app, '.', 3), '^[0-9]+') AS BIGINT), 0)] END AS parts
    FROM v
),
m2 AS (
    SELECT url_id, month, 0 AS dep, 0 AS fc,
           coalesce(parts > last_value(parts IGNORE NULLS) OVER w, false) AS up
    FROM m
    WINDOW w AS (PARTITION BY url_id ORDER BY created, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT url_id, month, CAST(sum(dep) AS BIGINT) AS deployments, CAST(sum(fc) AS BIGINT) AS form_changes,
       bool_or(up) AS upgraded
FROM (SELECT * FROM a2 UNION ALL SELECT * FROM m2)
GROUP BY url_id, month
