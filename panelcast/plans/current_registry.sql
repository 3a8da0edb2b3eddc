-- requires: current_comparison
SELECT state, model AS model_used, mae, rmse, mape, run_id, trained_at FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY best DESC, mape,
                               list_position(['SARIMA', 'Prophet', 'XGBoost', 'LSTM'], model), model) AS rn
  FROM current_comparison)
WHERE rn = 1
