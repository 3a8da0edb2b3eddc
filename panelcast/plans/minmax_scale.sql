-- requires: holdout_split
SELECT state, week_start, value, (value - train_min) / train_range AS scaled, train_min, train_range
FROM (SELECT state, week_start, value,
             min(value) FILTER (WHERE NOT is_holdout) OVER (PARTITION BY state) AS train_min,
             CASE WHEN max(value) FILTER (WHERE NOT is_holdout) OVER (PARTITION BY state)
                       - min(value) FILTER (WHERE NOT is_holdout) OVER (PARTITION BY state) = 0 THEN 1.0
                  ELSE max(value) FILTER (WHERE NOT is_holdout) OVER (PARTITION BY state)
                       - min(value) FILTER (WHERE NOT is_holdout) OVER (PARTITION BY state) END AS train_range
      FROM holdout_split)
WHERE train_min IS NOT NULL
