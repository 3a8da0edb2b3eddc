-- requires: servable_keys
SELECT q.request_id, q.received_at,
       CASE WHEN q.status = 'ok' THEN q.matched END AS state,
       q.weeks_used, q.status
FROM (SELECT r.request_id, r.received_at, CAST(COALESCE(r.weeks, 8) AS INTEGER) AS weeks_used, k.matched,
             CASE WHEN r.weeks IS NOT NULL AND r.weeks NOT BETWEEN 1 AND 26 THEN 'bad_weeks'
                  WHEN k.matched IS NULL THEN 'not_found' ELSE 'ok' END AS status
      FROM forecast_requests r
      LEFT JOIN (SELECT lower(replace(state, '-', ' ')) AS form, min(state) AS matched
                 FROM servable_keys GROUP BY 1) k
        ON r.state_path <> '' AND lower(replace(r.state_path, '-', ' ')) = k.form) q
