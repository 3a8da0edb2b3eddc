-- requires: classified_rows
SELECT state, obs_date, value, upload_id FROM classified_rows WHERE reason IS NULL
