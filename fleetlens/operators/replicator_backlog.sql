-- Replicator lag: each checkpoint paired with every same-day snapshot of its partner.
WITH snaps AS (
    SELECT u.partner_name, CAST(s.created AS DATE) AS day,
           CASE WHEN json_valid(s.doc) THEN s.doc END AS doc
    FROM snapshots s JOIN urls u ON u.id = s.url_id
    WHERE u.partner_name IS NOT NULL
),
pairs AS (
    SELECT c.partner_name, c.created, c.source, c.seq,
           TRY_CAST(json_extract_string(s.doc, '$.couchdb."' || replace(replace(c.source, 'core-', ''), '-', '') || '".update_sequence') AS BIGINT) AS seq_now
    FROM checkpoints c JOIN snaps s ON s.partner_name = c.partner_name AND s.day = c.created
)
SELECT partner_name, created, source, seq_now - seq AS backlog FROM pairs WHERE seq_now IS NOT NULL
