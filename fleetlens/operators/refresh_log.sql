-- Last refresh of each report named like 'fleetmon_%' and its age in days at 2024-04-30.
SELECT view_name, max(start_date) AS last_refresh,
       CAST(date_diff('day', CAST(max(start_date) AS DATE), DATE '2024-04-30') AS INTEGER) AS days_since_refresh
FROM refresh_audit WHERE view_name LIKE 'fleetmon_%'
GROUP BY view_name
