-- requires: current_comparison
SELECT model, mean_mae, mean_rmse, mean_mape, n_series,
       CAST(row_number() OVER (ORDER BY mean_mape, model) AS INTEGER) AS rank
FROM (SELECT model, avg(mae) AS mean_mae, avg(rmse) AS mean_rmse, avg(mape) AS mean_mape, count(*) AS n_series
      FROM current_comparison GROUP BY model)
