-- Runs of failed scrapes per instance, with start, end and the first one's status.
WITH scrapes AS (
    SELECT url_id, created, count(*) FILTER (doctype = 'error') > 0 AS failed,
           min_by(doc, id) FILTER (doctype = 'error') AS error
    FROM snapshots WHERE created IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY url_id ORDER BY created)
              - row_number() OVER (PARTITION BY url_id, failed ORDER BY created) AS run,
           lead(created) OVER (PARTITION BY url_id ORDER BY created) AS following
    FROM scrapes
)
SELECT n.url_id, regexp_replace(u.url, '^https://', '') AS instance, u.partner_name, min(created) AS started,
       CASE WHEN count(*) = count(following) THEN max(following) END AS ended, count(*) AS failed_scrapes,
       min_by(struct_pack(cause := CASE WHEN json_valid(error) THEN error->>'$.status' END), created).cause AS cause
FROM numbered n JOIN urls u ON u.id = n.url_id WHERE failed GROUP BY n.url_id, u.url, u.partner_name, run
