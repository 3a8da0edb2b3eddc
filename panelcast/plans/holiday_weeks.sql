-- requires: weekly_panel
SELECT w.week_start,
       CAST((SELECT count(DISTINCT h.holiday_date) FROM holiday_calendar h
             WHERE h.holiday_date BETWEEN w.week_start AND w.week_start + 6) AS INTEGER) AS n_holidays,
       CASE WHEN EXISTS (SELECT 1 FROM holiday_calendar h
                         WHERE h.holiday_date BETWEEN w.week_start AND w.week_start + 6) THEN 1 ELSE 0 END AS holiday_flag
FROM (SELECT DISTINCT week_start FROM weekly_panel) w
