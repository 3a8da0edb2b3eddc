-- requires: future_dates, weekly_panel
SELECT f.state, f.week_number, f.week_start, f.forecast_date,
       CAST(round(CAST(CASE WHEN l.value < 0 THEN 0 ELSE l.value END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS predicted
FROM future_dates f
JOIN (SELECT state, arg_max(value, week_start) AS value FROM weekly_panel GROUP BY state) l ON f.state = l.state
