-- requires: ingest_uploads
SELECT i.state, CAST(i.obs_date - CAST(isodow(i.obs_date) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(sum(CAST(i.value AS DECIMAL(38, 10))) AS DOUBLE) AS value, count(*) AS n_obs
FROM ingest_uploads i JOIN uploads u ON i.upload_id = u.upload_id
WHERE u.uploaded_at <= TIMESTAMP '2023-01-16 00:00:00'
GROUP BY 1, 2
