-- requires: weekly_totals
SELECT state,
       CAST(CASE WHEN count(*) >= 3 AND min(gap) = max(gap) THEN min(gap) ELSE 7 END AS INTEGER) AS step_days,
       count(*) AS n_weeks
FROM (SELECT state, week_start,
             week_start - lag(week_start) OVER (PARTITION BY state ORDER BY week_start) AS gap
      FROM weekly_totals)
GROUP BY state
