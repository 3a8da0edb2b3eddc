-- requires: current_comparison
SELECT model, count(*) AS n_series, avg(mape) AS mean_mape, median(mape) AS median_mape,
       min(mape) AS min_mape, max(mape) AS max_mape, count(*) FILTER (WHERE best) AS wins,
       avg(mae) AS mean_mae, avg(rmse) AS mean_rmse
FROM current_comparison GROUP BY model
