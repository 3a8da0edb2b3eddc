-- requires: holdout_split
SELECT state, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) FILTER (WHERE NOT is_holdout) AS train_rows,
       count(*) FILTER (WHERE is_holdout) AS holdout_rows,
       count(*) FILTER (WHERE is_filled) AS filled_rows,
       min(value) AS min_value, max(value) AS max_value,
       CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) AS total_value
FROM holdout_split GROUP BY state
