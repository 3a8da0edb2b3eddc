-- requires: weekly_panel
SELECT p.state, p.week_start, p.value, p.is_filled,
       lag(p.value, 1) OVER w AS lag_1,
       lag(p.value, 4) OVER w AS lag_4,
       lag(p.value, 13) OVER w AS lag_13,
       CASE WHEN count(p.value) OVER w4 = 4 THEN avg(p.value) OVER w4 END AS roll_mean_4,
       CASE WHEN count(p.value) OVER w4 = 4 THEN stddev_samp(p.value) OVER w4 END AS roll_std_4,
       CASE WHEN count(p.value) OVER w8 = 8 THEN avg(p.value) OVER w8 END AS roll_mean_8,
       CASE WHEN count(p.value) OVER w8 = 8 THEN stddev_samp(p.value) OVER w8 END AS roll_std_8,
       CAST(weekofyear(p.week_start) AS INTEGER) AS week_of_year,
       CAST(month(p.week_start) AS INTEGER) AS month,
       CAST(quarter(p.week_start) AS INTEGER) AS quarter,
       CAST(isodow(p.week_start) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN EXISTS (SELECT 1 FROM holiday_calendar h
                         WHERE h.holiday_date BETWEEN p.week_start AND p.week_start + 6) THEN 1 ELSE 0 END AS holiday_flag
FROM weekly_panel p
WINDOW w AS (PARTITION BY p.state ORDER BY p.week_start),
       w4 AS (PARTITION BY p.state ORDER BY p.week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       w8 AS (PARTITION BY p.state ORDER BY p.week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
