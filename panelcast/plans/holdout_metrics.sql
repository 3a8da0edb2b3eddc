-- requires: naive_holdout_predictions
-- MAE is the exact decimal mean rounded half up to cents, in integer arithmetic.
SELECT state, model,
       CAST((CAST(sum(abs(CAST(CAST(actual AS VARCHAR) AS DECIMAL(38, 10)) - CAST(CAST(predicted AS VARCHAR) AS DECIMAL(38, 10)))) * 10000000000 AS HUGEINT)
             // count(*) + 50000000) // 100000000 AS DOUBLE) / 100 AS mae,
       CAST(round(CAST(sqrt(avg((actual - predicted) * (actual - predicted))) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS rmse,
       CASE WHEN count(*) FILTER (WHERE actual <> 0) = 0 THEN 999.0
            ELSE CAST(round(CAST(100 * avg(abs(actual - predicted) / abs(actual)) FILTER (WHERE actual <> 0)
                                 AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS mape,
       CAST(count(*) AS INTEGER) AS n_points
FROM naive_holdout_predictions GROUP BY state, model
