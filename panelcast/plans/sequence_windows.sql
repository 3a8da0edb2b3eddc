-- requires: minmax_scale, holdout_split
SELECT state, week_start, lookback, target FROM (
  SELECT m.state, m.week_start, m.scaled AS target,
         row_number() OVER w AS rn,
         list_value(lag(m.scaled, 13) OVER w, lag(m.scaled, 12) OVER w, lag(m.scaled, 11) OVER w,
                    lag(m.scaled, 10) OVER w, lag(m.scaled, 9) OVER w, lag(m.scaled, 8) OVER w,
                    lag(m.scaled, 7) OVER w, lag(m.scaled, 6) OVER w, lag(m.scaled, 5) OVER w,
                    lag(m.scaled, 4) OVER w, lag(m.scaled, 3) OVER w, lag(m.scaled, 2) OVER w,
                    lag(m.scaled, 1) OVER w) AS lookback
  FROM minmax_scale m JOIN holdout_split h ON m.state = h.state AND m.week_start = h.week_start
  WHERE NOT h.is_holdout
  WINDOW w AS (PARTITION BY m.state ORDER BY m.week_start))
WHERE rn > 13
