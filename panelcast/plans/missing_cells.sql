-- requires: weekly_panel
SELECT s.state, w.week_start, CASE WHEN p.state IS NULL THEN 1 ELSE 0 END AS missing
FROM (SELECT DISTINCT state FROM weekly_panel) s
CROSS JOIN (SELECT DISTINCT week_start FROM weekly_panel) w
LEFT JOIN weekly_panel p ON p.state = s.state AND p.week_start = w.week_start
