-- requires: accepted_uploads, classified_rows
SELECT a.upload_id, a.file_name, a.uploaded_at, a.accepted,
       COALESCE(c.rows_read, 0) AS rows_read,
       COALESCE(c.rows_kept, 0) AS rows_kept,
       COALESCE(c.rows_read, 0) - COALESCE(c.rows_kept, 0) AS rows_dropped
FROM accepted_uploads a
LEFT JOIN (SELECT upload_id, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_kept
           FROM classified_rows GROUP BY upload_id) c ON a.upload_id = c.upload_id
