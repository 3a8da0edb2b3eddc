-- requires: weekly_panel, current_registry
SELECT s.state, r.model_used, CASE WHEN r.model_used IS NULL THEN 'no_model' ELSE 'ok' END AS status
FROM (SELECT DISTINCT state FROM weekly_panel) s LEFT JOIN current_registry r ON s.state = r.state
