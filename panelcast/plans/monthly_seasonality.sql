-- requires: weekly_panel
SELECT CAST(month(week_start) AS INTEGER) AS month, strftime(min(week_start), '%b') AS month_name,
       avg(value) AS avg_value, count(*) AS n_rows
FROM weekly_panel GROUP BY 1
