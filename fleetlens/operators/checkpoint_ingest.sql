-- Replicator positions of active tenants for 2024-04-30 whose (partner, day, source) key is not
-- yet in checkpoints; several rows for one key keep the least seq.
WITH p AS (
    SELECT partner_name, seq, source FROM progress
    WHERE partner_name IN (SELECT partner_name FROM tenants WHERE status = 'Active') AND seq <> '0'
),
t AS (
    SELECT partner_name, DATE '2024-04-30' AS created,
           TRY_CAST(split_part(seq, '-', 1) AS BIGINT) AS seq, split_part(source, '/', 2) AS source
    FROM p
),
m AS (
    SELECT partner_name, created, source, min(seq) AS seq FROM t WHERE seq IS NOT NULL GROUP BY ALL
)
SELECT m.partner_name, m.created, m.seq, m.source
FROM m ANTI JOIN checkpoints c
  ON c.partner_name = m.partner_name AND c.created = m.created AND c.source = m.source
