-- requires: holdout_split
SELECT state, model, CAST(9 - row_from_end AS INTEGER) AS step, week_start, value AS actual,
       CASE model WHEN 'last_value' THEN last_train
                  WHEN 'mean_4' THEN mean4
                  ELSE COALESCE(lag52, last_train) END AS predicted
FROM (SELECT state, week_start, value, row_from_end, is_holdout,
             max(value) FILTER (WHERE row_from_end = 9) OVER (PARTITION BY state) AS last_train,
             avg(value) FILTER (WHERE row_from_end BETWEEN 9 AND 12) OVER (PARTITION BY state) AS mean4,
             lag(value, 52) OVER (PARTITION BY state ORDER BY week_start) AS lag52,
             count(*) OVER (PARTITION BY state) AS n
      FROM holdout_split) h
CROSS JOIN (VALUES ('last_value'), ('mean_4'), ('seasonal_52')) m(model)
WHERE is_holdout AND n >= 28
