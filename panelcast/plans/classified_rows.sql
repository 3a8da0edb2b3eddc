-- requires: accepted_uploads, parse_sale_dates, parse_totals
-- Every workbook row with its parsed values and the first reason it is dropped (NULL when kept).
SELECT r.state, r.sale_date, r.total, r.category, r.upload_id, d.obs_date, t.value,
       CASE WHEN NOT COALESCE(a.accepted, false) THEN 'rejected_upload'
            WHEN r.state IS NULL THEN 'missing_state'
            WHEN d.obs_date IS NULL THEN 'bad_date'
            WHEN t.value IS NULL THEN 'bad_total' END AS reason
FROM workbook_rows r
LEFT JOIN accepted_uploads a ON r.upload_id = a.upload_id
LEFT JOIN parse_sale_dates d ON r.sale_date IS NOT DISTINCT FROM d.sale_date
LEFT JOIN parse_totals t ON r.total IS NOT DISTINCT FROM t.total
