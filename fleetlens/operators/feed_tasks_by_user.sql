-- Task totals per worker and title per partner and instance.
-- Built on the tasks_by_user statement (default as_of 2024-04-30 12:00 UTC).
WITH report AS (
    WITH active AS (
        SELECT partner_name, min(partner_short_name) AS partner_short_name
        FROM tenants WHERE status = 'Active' GROUP BY partner_name
    ),
    docs_once AS (
        SELECT DISTINCT partner_name, doc FROM docs
        WHERE partner_name IN (SELECT partner_name FROM active) AND json_valid(doc)
    ),
    tasks AS (
        SELECT partner_name,
               json_extract_string(doc, '$.user') AS chw,
               json_extract_string(doc, '$.emission.title') AS task,
               json_extract_string(doc, '$.state') AS state,
               TRY_CAST(json_extract_string(doc, '$.authoredOn') AS BIGINT) AS ms
        FROM docs_once
        WHERE json_extract_string(doc, '$.type') = 'task'
    ),
    counts AS (
        SELECT partner_name, chw, task,
               count(state) AS docs,
               count(*) FILTER (WHERE state = 'Cancelled') AS cancelled,
               count(*) FILTER (WHERE state = 'Completed') AS completed
        FROM tasks WHERE ms >= 1709251200000
        GROUP BY ALL
    )
    SELECT c.partner_name, a.partner_short_name, chw, task, docs, cancelled, completed,
           round_even(CAST(cancelled AS DOUBLE) / NULLIF(docs, 0) * 100, 0) AS cancelled_perc,
           round_even(CAST(completed AS DOUBLE) / NULLIF(docs, 0) * 100, 0) AS completed_perc
    FROM counts c JOIN active a USING (partner_name)
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT r.partner_name, g.instance, r.chw, r.task, r.docs, r.cancelled, r.completed
FROM report r JOIN registry g USING (partner_name)
