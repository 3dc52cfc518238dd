-- Fleet counts from each registered instance's latest monitoring and analysis snapshots.
WITH latest AS (
    SELECT url_id, doctype, doc FROM (
        SELECT s.*, row_number() OVER (PARTITION BY url_id, doctype ORDER BY created DESC NULLS LAST, id DESC) AS rn
        FROM snapshots s
        WHERE doctype IN ('monitoring', 'analysis') AND url_id IN (SELECT id FROM urls)
    ) WHERE rn = 1
),
v AS (
    SELECT url_id, json_extract_string(doc, '$.version.app') AS app
    FROM latest WHERE doctype = 'monitoring' AND json_valid(doc)
),
parts AS (
    SELECT url_id, [
        coalesce(TRY_CAST(regexp_extract(split_part(app, '.', 1), '^[0-9]+') AS BIGINT), 0),
        coalesce(TRY_CAST(regexp_extract(split_part(app, '.', 2), '^[0-9]+') AS BIGINT), 0),
        coalesce(TRY_CAST(regexp_extract(split_part(app, '.', 3), '^[0-9]+') AS BIGINT), 0)] AS p
    FROM v WHERE regexp_matches(app, '^[0-9]')
),
a AS (
    SELECT url_id, doc FROM latest WHERE doctype = 'analysis' AND json_valid(doc) AND json_type(doc) = 'OBJECT'
),
entries AS (
    SELECT url_id, k, json_extract(doc, '$."' || k || '"') AS v FROM a, unnest(json_keys(doc)) AS t(k)
)
SELECT 'major_version' AS dimension, CAST(p[1] AS VARCHAR) AS key, count(*) AS value FROM parts GROUP BY p[1]
UNION ALL
SELECT 'highest_version', array_to_string(p, '.'), count(*) FROM parts WHERE p = (SELECT max(p) FROM parts) GROUP BY p
UNION ALL
SELECT 'declarative_config', '', count(*) FROM entries
WHERE k = 'isDeclarativeConfig' AND json_type(v) = 'BOOLEAN' AND CAST(v AS VARCHAR) = 'true' HAVING count(*) > 0
UNION ALL
SELECT 'outbound_push', '', count(*) FROM entries
WHERE k = 'countOfOutboundPushes' AND json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(CAST(v AS VARCHAR) AS DOUBLE) > 0 HAVING count(*) > 0
UNION ALL
SELECT 'transition', substr(k, 13), count(*) FROM entries
WHERE starts_with(k, 'transitions.') AND json_type(v) = 'VARCHAR' AND json_extract_string(v, '$') = 'true' GROUP BY k
UNION ALL
SELECT 'permission', substr(k, 12), CAST(sum(TRY_CAST(CAST(v AS VARCHAR) AS DOUBLE)) AS BIGINT) FROM entries
WHERE starts_with(k, 'permission.') AND json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY k
