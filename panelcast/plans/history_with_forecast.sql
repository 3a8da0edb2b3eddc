-- requires: recent_history, naive_forecast
SELECT t.*, o.origin FROM (
  SELECT state, week_start, 'actual' AS kind, value, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
  FROM recent_history
  UNION ALL
  SELECT state, week_start, 'forecast' AS kind, predicted AS value, 0.9 * predicted AS lower, 1.1 * predicted AS upper
  FROM naive_forecast) t
JOIN (SELECT state, max(week_start) AS origin FROM recent_history GROUP BY state) o ON t.state = o.state
