-- requires: weekly_panel
WITH yearly AS (SELECT state, year(week_start) AS year, CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) AS total
                FROM weekly_panel GROUP BY 1, 2),
     years AS (SELECT DISTINCT year(week_start) AS year FROM weekly_panel),
     states AS (SELECT DISTINCT state FROM weekly_panel)
SELECT s.state, CAST(y.year AS INTEGER) AS year, p.total AS prev_total, c.total AS total,
       CASE WHEN p.total <> 0 THEN 100 * (c.total - p.total) / p.total END AS growth_pct
FROM states s CROSS JOIN years y
LEFT JOIN yearly p ON p.state = s.state AND p.year = y.year - 1
LEFT JOIN yearly c ON c.state = s.state AND c.year = y.year
WHERE y.year > (SELECT min(year) FROM years)
