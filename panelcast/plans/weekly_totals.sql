-- requires: ingest_uploads
SELECT state, CAST(obs_date - CAST(isodow(obs_date) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) AS value, count(*) AS n_obs
FROM ingest_uploads GROUP BY 1, 2
