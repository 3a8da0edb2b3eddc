-- requires: ingest_uploads
WITH parts AS (
  SELECT upload_id, state, CAST(obs_date - CAST(isodow(obs_date) - 1 AS INTEGER) AS DATE) AS week_start,
         sum(CAST(value AS DECIMAL(38, 10))) AS part, count(*) AS n_obs
  FROM ingest_uploads GROUP BY 1, 2, 3)
SELECT upload_id, state, week_start,
       CAST(sum(part) OVER (earlier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE) AS value_before,
       CAST(sum(part) OVER (earlier ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS value_after,
       n_obs
FROM parts JOIN uploads USING (upload_id)
WINDOW earlier AS (PARTITION BY state, week_start ORDER BY uploaded_at, upload_id)
