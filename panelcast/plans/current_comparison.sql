-- Rows of each state's latest run (greatest trained_at, then larger run_id), copies collapsed.
SELECT DISTINCT s.state, s.model, s.best, s.mae, s.rmse, s.mape, s.run_id, s.trained_at
FROM model_scores s
JOIN (SELECT state, arg_max(run_id, (trained_at, run_id)) AS run_id
      FROM model_scores GROUP BY state) l ON s.state = l.state AND s.run_id = l.run_id
