-- Dashboard data-source freshness per snapshot: on time, late or failed.
WITH ds AS (
    SELECT s.id, s.url_id, s.created, CAST(json_array_length(s.doc) AS BIGINT) AS total,
           CAST(json_extract(s.doc, '$') AS JSON[]) AS items
    FROM snapshots s
    WHERE s.doctype = 'datasource' AND json_valid(s.doc) AND json_type(s.doc) = 'ARRAY'
),
el AS (
    SELECT id, url_id, created, total,
           TRY_CAST(json_extract_string(e, '$.refresh_interval') AS DOUBLE) AS iv,
           epoch(created) - epoch(TRY_CAST(regexp_replace(json_extract_string(e, '$.date_last_refresh'),
                 '([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP)) AS age
    FROM ds, unnest(items) AS u(e)
),
agg AS (
    SELECT id, url_id, created, total,
           count(*) FILTER (WHERE iv <> 0 AND age <= iv) AS successful_refresh,
           count(*) FILTER (WHERE iv <> 0 AND age > iv AND age <= 5 * iv) AS potential_failed_refresh,
           count(*) FILTER (WHERE iv <> 0 AND age > 5 * iv) AS failed_refresh
    FROM el WHERE iv IS NOT NULL AND iv <> 0
    GROUP BY id, url_id, created, total
)
SELECT a.id, a.created, u.partner_name, a.total AS total_datasources,
       a.successful_refresh, a.potential_failed_refresh, a.failed_refresh,
       (a.potential_failed_refresh + a.failed_refresh) // a.total AS percent_failed_refresh,
       (a.potential_failed_refresh + a.failed_refresh) / CAST(a.total AS DOUBLE) AS overdue_ratio
FROM agg a LEFT JOIN urls u ON u.id = a.url_id
