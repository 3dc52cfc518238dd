-- Per registered instance and month: monitoring snapshots, latest version, document growth
-- from the month's first to last snapshot, peak sentinel backlog and peak users past the limit.
WITH m AS (
    SELECT s.id, s.url_id, u.partner_name, s.created,
           CAST(date_trunc('month', s.created) AS DATE) AS month,
           CASE WHEN json_valid(s.doc) THEN json_extract_string(s.doc, '$.version.app') END AS app,
           TRY_CAST(CASE WHEN json_valid(s.doc) THEN json_extract_string(s.doc, '$.couchdb.core.doc_count') END AS BIGINT) AS doc_count,
           TRY_CAST(CASE WHEN json_valid(s.doc) THEN json_extract_string(s.doc, '$.sentinel.backlog') END AS BIGINT) AS backlog,
           TRY_CAST(CASE WHEN json_valid(s.doc) THEN json_extract_string(s.doc, '$.replication_limit.count') END AS BIGINT) AS limit_users
    FROM snapshots s JOIN urls u ON u.id = s.url_id
    WHERE s.doctype = 'monitoring' AND s.created IS NOT NULL
),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY url_id, month ORDER BY created, id) AS first_rn,
           row_number() OVER (PARTITION BY url_id, month ORDER BY created DESC, id DESC) AS last_rn
    FROM m
)
SELECT url_id, partner_name, month, count(*) AS snapshots,
       max(app) FILTER (WHERE last_rn = 1) AS version,
       max(doc_count) FILTER (WHERE last_rn = 1) - max(doc_count) FILTER (WHERE first_rn = 1) AS doc_count_growth,
       max(backlog) AS max_sentinel_backlog,
       max(limit_users) AS max_users_past_replication_limit
FROM r
GROUP BY url_id, partner_name, month
