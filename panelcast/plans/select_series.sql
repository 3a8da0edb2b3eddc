-- requires: weekly_panel
SELECT state, week_start, value, is_filled FROM weekly_panel
WHERE state IN ('Velmora Central', 'VELMORA CENTRAL', 'No Such Region 000000')
