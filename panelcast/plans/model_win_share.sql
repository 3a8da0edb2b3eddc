-- requires: current_registry
SELECT model_used AS model, count(*) AS wins,
       100.0 * count(*) / (SELECT count(*) FROM current_registry) AS share_pct
FROM current_registry GROUP BY model_used
