-- requires: current_registry
SELECT CAST(row_number() OVER (ORDER BY mape, state) AS INTEGER) AS rank, state, model_used, mape
FROM current_registry
