-- requires: weekly_panel
SELECT count(*) AS n_rows, count(DISTINCT state) AS n_series,
       min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) FILTER (WHERE is_filled) AS filled_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(value) AS min_value, max(value) AS max_value
FROM weekly_panel
