-- requires: classified_rows
SELECT state, sale_date, total, category, upload_id, reason FROM classified_rows WHERE reason IS NOT NULL
