-- requires: weekly_panel
SELECT week_start, CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) AS total_value, count(*) AS n_series
FROM weekly_panel GROUP BY week_start
