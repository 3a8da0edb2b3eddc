-- requires: weekly_totals, infer_cadence
-- A dense grid per state from its first to last week, forward-filled from the latest observed week.
SELECT g.state, g.week_start,
       last_value(w.value IGNORE NULLS) OVER (PARTITION BY g.state ORDER BY g.week_start
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       w.value IS NULL AS is_filled
FROM (SELECT b.state, CAST(unnest(generate_series(CAST(b.first_week AS TIMESTAMP), CAST(b.last_week AS TIMESTAMP),
                                                  to_days(c.step_days))) AS DATE) AS week_start
      FROM (SELECT state, min(week_start) AS first_week, max(week_start) AS last_week
            FROM weekly_totals GROUP BY state) b
      JOIN infer_cadence c ON b.state = c.state) g
LEFT JOIN weekly_totals w ON g.state = w.state AND g.week_start = w.week_start
