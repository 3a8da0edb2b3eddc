-- requires: weekly_panel
SELECT s.state, s.last_week + 7 AS week_start, s.last_week + 13 AS forecast_date,
       s.v1 AS lag_1,
       CASE WHEN s.n >= 4 THEN s.v4 ELSE s.mean_all END AS lag_4,
       CASE WHEN s.n >= 13 THEN s.v13 ELSE s.mean_all END AS lag_13,
       s.mean4 AS roll_mean_4, CASE WHEN s.n >= 4 THEN s.sd4 ELSE 0.0 END AS roll_std_4,
       s.mean8 AS roll_mean_8, CASE WHEN s.n >= 8 THEN s.sd8 ELSE 0.0 END AS roll_std_8,
       CAST(weekofyear(s.last_week + 7) AS INTEGER) AS week_of_year,
       CAST(month(s.last_week + 7) AS INTEGER) AS month,
       CAST(quarter(s.last_week + 7) AS INTEGER) AS quarter,
       CAST(isodow(s.last_week + 7) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN EXISTS (SELECT 1 FROM holiday_calendar h
                         WHERE h.holiday_date BETWEEN s.last_week + 7 AND s.last_week + 13) THEN 1 ELSE 0 END AS holiday_flag
FROM (SELECT state, max(week_start) AS last_week, count(*) AS n, avg(value) AS mean_all,
             max(value) FILTER (WHERE rfe = 1) AS v1,
             max(value) FILTER (WHERE rfe = 4) AS v4,
             max(value) FILTER (WHERE rfe = 13) AS v13,
             avg(value) FILTER (WHERE rfe <= 4) AS mean4,
             stddev_samp(value) FILTER (WHERE rfe <= 4) AS sd4,
             avg(value) FILTER (WHERE rfe <= 8) AS mean8,
             stddev_samp(value) FILTER (WHERE rfe <= 8) AS sd8
      FROM (SELECT state, week_start, value,
                   row_number() OVER (PARTITION BY state ORDER BY week_start DESC) AS rfe
            FROM weekly_panel)
      GROUP BY state) s
