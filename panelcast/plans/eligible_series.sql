-- requires: weekly_panel
SELECT state, n_rows, greatest(n_rows - 8, 0) AS train_rows,
       n_rows >= 28 AS eligible, greatest(n_rows - 8, 0) >= 23 AS sequence_eligible,
       CASE WHEN n_rows >= 28 THEN NULL ELSE 'too_short' END AS reason
FROM (SELECT state, count(*) AS n_rows FROM weekly_panel GROUP BY state)
