-- Distinct device users per tenant in the 30 days up to each date, and on the date itself.
WITH active AS (
    SELECT DISTINCT partner_name, user_name, period_start AS date FROM devices
    WHERE partner_name IN (SELECT partner_name FROM tenants WHERE status = 'Active') AND period_start <= DATE '2024-04-30'
),
calendar AS (
    SELECT partner_name, CAST(unnest(generate_series(min(date), DATE '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS date
    FROM active GROUP BY partner_name
)
SELECT c.partner_name, c.date, count(DISTINCT a.user_name) AS active_users,
       count(DISTINCT a.user_name) FILTER (a.date = c.date) AS daily_users
FROM calendar c JOIN active a ON a.partner_name = c.partner_name AND a.date BETWEEN c.date - 29 AND c.date
GROUP BY ALL
