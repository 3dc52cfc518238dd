-- Share of device users per tenant who are active for longer than each duration.
WITH workers AS (
    SELECT partner_name, user_name, max(period_start) - min(period_start) AS days,
           max(period_start) <= DATE '2024-04-30' - 30 AS gone
    FROM devices
    WHERE partner_name IN (SELECT partner_name FROM tenants WHERE status = 'Active') AND period_start <= DATE '2024-04-30'
    GROUP BY ALL
),
steps AS (
    SELECT partner_name, days, count(*) FILTER (gone) AS stopped,
           (SELECT count(*) FROM workers o WHERE o.partner_name = w.partner_name AND o.days >= w.days) AS at_risk
    FROM workers w GROUP BY ALL HAVING count(*) FILTER (gone) > 0
)
SELECT partner_name, CAST(days AS INTEGER) AS days, at_risk, stopped,
       (SELECT product(1 - o.stopped / o.at_risk) FROM steps o WHERE o.partner_name = s.partner_name AND o.days <= s.days) AS survival
FROM steps s
