-- Duplicate key values of three stored reports (rows with a NULL key part never collide).
WITH last_sync AS (
    WITH active AS (
        SELECT partner_name FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    docs_once AS (
        SELECT DISTINCT partner_name, doc FROM docs
        WHERE partner_name IN (SELECT partner_name FROM active) AND json_valid(doc)
    ),
    info AS (
        SELECT partner_name, json_extract_string(doc, '$.doc_id') AS uuid,
               json_extract_string(doc, '$.latest_replication_date') AS lrd
        FROM docs_once WHERE json_extract_string(doc, '$.type') = 'info'
    ),
    users AS (
        SELECT partner_name, json_extract_string(doc, '$.contact_id') AS chw,
               json_extract_string(doc, '$.name') AS chw_username
        FROM docs_once WHERE json_extract_string(doc, '$.type') = 'user-settings'
    ),
    synced AS (
        SELECT f.partner_name, f.chw AS chw_id, u.chw_username, max(i.lrd) AS lrd
        FROM forms f
        JOIN info i ON i.partner_name = f.partner_name AND i.uuid = f.uuid
        JOIN users u ON u.partner_name = f.partner_name AND u.chw = f.chw
        WHERE f.partner_name IN (SELECT partner_name FROM active)
          AND i.lrd IS NOT NULL AND i.lrd <> 'unknown'
        GROUP BY ALL
    )
    SELECT partner_name, chw_id, chw_username, TRY_CAST(left(lrd, 10) AS DATE) AS last_sync,
           CAST(date_diff('day', TRY_CAST(left(lrd, 10) AS DATE), DATE '2024-04-30') AS INTEGER) AS days_since_last_sync
    FROM synced
),
feedback AS (
    WITH active AS (
        SELECT partner_name FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    fb AS (
        SELECT DISTINCT partner_name, doc FROM meta
        WHERE partner_name IN (SELECT partner_name FROM active) AND json_valid(doc)
          AND json_extract_string(doc, '$.type') = 'feedback'
    )
    SELECT partner_name,
           json_extract_string(doc, '$._id') AS uuid,
           json_extract_string(doc, '$.meta.user.name') AS username,
           TRY_CAST(regexp_replace(json_extract_string(doc, '$.meta.time'), '([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) AS reported,
           json_extract_string(doc, '$.meta.source') AS source,
           '<pre>' || coalesce(json_extract_string(doc, '$.info.message'), json_extract_string(doc, '$.info'), '') || '</pre>' AS detail
    FROM fb
),
messaging AS (
    WITH m AS (
        SELECT s.id, s.url_id, s.created, coalesce(u.partner_name, u.url) AS partner_name,
               CASE WHEN json_valid(s.doc) THEN s.doc END AS doc
        FROM snapshots s JOIN urls u ON u.id = s.url_id
        WHERE s.doctype = 'monitoring'
    ),
    v AS (
        SELECT id, url_id, created, partner_name,
               CASE WHEN json_extract_string(doc, '$.couchdb.core.doc_count') IS NULL THEN 0
                    ELSE TRY_CAST(json_extract_string(doc, '$.couchdb.core.doc_count') AS BIGINT) END AS dc,
               CASE WHEN json_extract_string(doc, '$.messaging.outgoing.state.due') IS NULL THEN 0
                    ELSE TRY_CAST(json_extract_string(doc, '$.messaging.outgoing.state.due') AS BIGINT) END AS due,
               CASE WHEN json_extract_string(doc, '$.messaging.outgoing.state.muted') IS NULL THEN 0
                    ELSE TRY_CAST(json_extract_string(doc, '$.messaging.outgoing.state.muted') AS BIGINT) END AS muted,
               CASE WHEN json_extract_string(doc, '$.messaging.outgoing.state.failed') IS NULL THEN 0
                    ELSE TRY_CAST(json_extract_string(doc, '$.messaging.outgoing.state.failed') AS BIGINT) END AS failed,
               CASE WHEN json_extract_string(doc, '$.messaging.outgoing.state.delivered') IS NULL THEN 0
                    ELSE TRY_CAST(json_extract_string(doc, '$.messaging.outgoing.state.delivered') AS BIGINT) END AS delivered,
               CASE WHEN json_extract_string(doc, '$.messaging.outgoing.state.scheduled') IS NULL THEN 0
                    ELSE TRY_CAST(json_extract_string(doc, '$.messaging.outgoing.state.scheduled') AS BIGINT) END AS scheduled,
               CASE WHEN json_extract_string(doc, '$.replication_limit.count') IS NULL THEN 0
                    ELSE TRY_CAST(json_extract_string(doc, '$.replication_limit.count') AS BIGINT) END AS users_past_replication_limit
        FROM m
    ),
    l AS (
        SELECT *, dc - lag(dc, 1, 0) OVER (PARTITION BY url_id ORDER BY created NULLS LAST, id) AS delta_of_doc FROM v
    ),
    r AS (
        SELECT *, CAST(created AS DATE) AS reported,
               row_number() OVER (PARTITION BY partner_name, CAST(created AS DATE) ORDER BY created, id) AS rn
        FROM l
    )
    SELECT partner_name, reported, due, muted, failed, delivered, scheduled, users_past_replication_limit, delta_of_doc
    FROM r WHERE rn = 1
)
SELECT 'worker_last_sync' AS report,
       [CAST(partner_name AS VARCHAR), CAST(chw_id AS VARCHAR), CAST(chw_username AS VARCHAR)] AS key_value,
       count(*) AS n
FROM last_sync WHERE partner_name IS NOT NULL AND chw_id IS NOT NULL AND chw_username IS NOT NULL
GROUP BY partner_name, chw_id, chw_username HAVING count(*) > 1
UNION ALL
SELECT 'feedback_docs', [CAST(partner_name AS VARCHAR), CAST(uuid AS VARCHAR)], count(*)
FROM feedback WHERE partner_name IS NOT NULL AND uuid IS NOT NULL
GROUP BY partner_name, uuid HAVING count(*) > 1
UNION ALL
SELECT 'messaging_daily', [CAST(partner_name AS VARCHAR), CAST(reported AS VARCHAR)], count(*)
FROM messaging WHERE partner_name IS NOT NULL AND reported IS NOT NULL
GROUP BY partner_name, reported HAVING count(*) > 1
