-- requires: ingest_uploads, weekly_totals
WITH keys AS (
  SELECT state, count(*) AS n_obs, CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) AS total,
         lower(trim(replace(state, '-', ' '), ' ')) AS form
  FROM ingest_uploads GROUP BY state),
weeks AS (SELECT state, count(*) AS n_weeks FROM weekly_totals GROUP BY state),
ranked AS (
  SELECT *, first_value(state) OVER (PARTITION BY form ORDER BY n_obs DESC, state) AS main_state,
         count(*) OVER (PARTITION BY form) AS spellings
  FROM keys JOIN weeks USING (state))
SELECT state, main_state, n_obs, total, n_weeks FROM ranked WHERE spellings > 1
