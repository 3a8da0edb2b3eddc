-- requires: prepare_panel, holdout_split
SELECT f.state, f.week_start, h.is_holdout,
       COALESCE(f.lag_1, avg(f.lag_1) FILTER (WHERE NOT h.is_holdout) OVER s, 0.0) AS lag_1,
       COALESCE(f.lag_4, avg(f.lag_4) FILTER (WHERE NOT h.is_holdout) OVER s, 0.0) AS lag_4,
       COALESCE(f.lag_13, avg(f.lag_13) FILTER (WHERE NOT h.is_holdout) OVER s, 0.0) AS lag_13,
       COALESCE(f.roll_mean_4, avg(f.roll_mean_4) FILTER (WHERE NOT h.is_holdout) OVER s, 0.0) AS roll_mean_4,
       COALESCE(f.roll_std_4, avg(f.roll_std_4) FILTER (WHERE NOT h.is_holdout) OVER s, 0.0) AS roll_std_4,
       COALESCE(f.roll_mean_8, avg(f.roll_mean_8) FILTER (WHERE NOT h.is_holdout) OVER s, 0.0) AS roll_mean_8,
       COALESCE(f.roll_std_8, avg(f.roll_std_8) FILTER (WHERE NOT h.is_holdout) OVER s, 0.0) AS roll_std_8
FROM prepare_panel f JOIN holdout_split h ON f.state = h.state AND f.week_start = h.week_start
WINDOW s AS (PARTITION BY f.state)
