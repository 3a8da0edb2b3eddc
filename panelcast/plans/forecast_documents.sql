-- requires: naive_forecast, current_registry
SELECT f.state, r.model_used,
       {'mae': r.mae, 'rmse': r.rmse, 'mape': r.mape} AS validation_metrics,
       list({'week_number': f.week_number, 'forecast_date': strftime(f.forecast_date, '%Y-%m-%d'),
             'predicted_sales': f.predicted} ORDER BY f.week_number) AS forecast,
       '2024-01-01T00:00:00' AS generated_at
FROM naive_forecast f JOIN current_registry r ON f.state = r.state
GROUP BY f.state, r.model_used, r.mae, r.rmse, r.mape
