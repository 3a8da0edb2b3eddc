-- requires: resolve_forecast_requests, current_registry
SELECT q.request_id, q.state, q.weeks_used, r.model_used, r.mae, r.rmse, r.mape, r.run_id
FROM resolve_forecast_requests q JOIN current_registry r ON q.state = r.state
WHERE q.status = 'ok'
