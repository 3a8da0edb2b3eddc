-- Uploads with their acceptance: an Excel file name (exact case) and a horizon of 1..26 or none.
SELECT upload_id, file_name, uploaded_at,
       COALESCE((suffix(file_name, '.xlsx') OR suffix(file_name, '.xls'))
                AND (weeks IS NULL OR weeks BETWEEN 1 AND 26), false) AS accepted
FROM uploads
