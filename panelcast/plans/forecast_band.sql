-- requires: naive_forecast
SELECT state, week_number, predicted / 1000000.0 AS predicted_m,
       0.9 * predicted / 1000000.0 AS lower_m, 1.1 * predicted / 1000000.0 AS upper_m
FROM naive_forecast
