-- requires: weekly_panel, current_registry
SELECT DISTINCT r.state FROM current_registry r WHERE r.state IN (SELECT state FROM weekly_panel)
