-- requires: weekly_panel
SELECT state, CAST(k AS INTEGER) AS week_number, CAST(last_week + 7 * CAST(k AS INTEGER) AS DATE) AS week_start,
       CAST(last_week + 7 * CAST(k AS INTEGER) + 6 AS DATE) AS forecast_date
FROM (SELECT state, max(week_start) AS last_week FROM weekly_panel GROUP BY state), range(1, 9) r(k)
