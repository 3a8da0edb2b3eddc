-- requires: weekly_totals
SELECT state, count(*) AS n_weeks, min(week_start) AS first_week, max(week_start) AS last_week
FROM weekly_totals GROUP BY state
