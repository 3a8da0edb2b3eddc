-- requires: holdout_metrics
SELECT state, model,
       row_number() OVER (PARTITION BY state ORDER BY mape,
                          list_position(['last_value', 'mean_4', 'seasonal_52'], model)) = 1 AS best,
       mae, rmse, mape
FROM holdout_metrics
