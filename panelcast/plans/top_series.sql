-- requires: weekly_panel
SELECT state, total_value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT state, total_value, row_number() OVER (ORDER BY total_value DESC, state) AS rank
  FROM (SELECT state, CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) AS total_value
        FROM weekly_panel GROUP BY state))
WHERE rank <= 10
