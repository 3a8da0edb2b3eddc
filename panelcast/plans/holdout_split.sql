-- requires: weekly_panel
SELECT state, week_start, value, is_filled,
       CAST(row_number() OVER (PARTITION BY state ORDER BY week_start DESC) AS INTEGER) AS row_from_end,
       row_number() OVER (PARTITION BY state ORDER BY week_start DESC) <= 8 AS is_holdout
FROM weekly_panel
