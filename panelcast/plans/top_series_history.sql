-- requires: weekly_panel
SELECT p.state, p.week_start, p.value, CAST(t.rank AS INTEGER) AS rank
FROM weekly_panel p JOIN (
  SELECT state, row_number() OVER (ORDER BY total_value DESC, state) AS rank
  FROM (SELECT state, CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) AS total_value
        FROM weekly_panel GROUP BY state)) t ON p.state = t.state
WHERE t.rank <= 6
