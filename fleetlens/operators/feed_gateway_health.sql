-- Daily messaging-gateway state per partner and instance (ok, stalled, idle), days from 2024-02-01;
-- states are computed over each partner's whole daily series first.
WITH report AS (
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
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
),
s AS (
    SELECT *, coalesce(delivered > lag(delivered) OVER (PARTITION BY partner_name ORDER BY reported NULLS LAST), false) AS rose
    FROM report
),
t AS (
    SELECT *, max(CASE WHEN rose THEN reported END) OVER (
               PARTITION BY partner_name ORDER BY reported NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_delivered
    FROM s
)
SELECT t.partner_name, g.instance, strftime(t.reported, '%Y-%m-%d') AS reported, t.due, t.delivered, t.scheduled,
       CASE WHEN rose THEN 'ok' WHEN due > 0 THEN 'stalled' ELSE 'idle' END AS gateway_state,
       strftime(t.last_delivered, '%Y-%m-%d') AS last_delivered
FROM t JOIN registry g USING (partner_name)
WHERE t.reported >= DATE '2024-02-01'
