-- Daily task counts by title and state per partner and instance, days from 2024-02-01.
-- Built on the tasks_by_state statement (default as_of 2024-04-30 12:00 UTC).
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
               json_extract_string(doc, '$.emission.title') AS task,
               json_extract_string(doc, '$.state') AS state,
               TRY_CAST(json_extract_string(doc, '$.authoredOn') AS BIGINT) AS ms
        FROM docs_once
        WHERE json_extract_string(doc, '$.type') = 'task'
    )
    SELECT t.partner_name, a.partner_short_name, t.task,
           DATE '1970-01-01' + CAST(floor(t.ms / 86400000) AS INTEGER) AS day,
           count(*) FILTER (WHERE state = 'Ready') AS ready,
           count(*) FILTER (WHERE state = 'Draft') AS draft,
           count(*) FILTER (WHERE state = 'Cancelled') AS cancelled,
           count(*) FILTER (WHERE state = 'Completed') AS completed,
           count(*) FILTER (WHERE state = 'Failed') AS failed
    FROM tasks t JOIN active a USING (partner_name)
    WHERE t.ms >= 1709251200000
    GROUP BY ALL
),
registry AS (
    SELECT partner_name, regexp_replace(url, '^https://', '') AS instance
    FROM urls WHERE partner_name IS NOT NULL
)
SELECT r.partner_name, g.instance, strftime(r.day, '%Y-%m-%d') AS day, r.task, r.ready, r.draft, r.cancelled, r.completed, r.failed
FROM report r JOIN registry g USING (partner_name)
WHERE r.day >= DATE '2024-02-01'
