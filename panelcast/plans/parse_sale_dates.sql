-- Each distinct raw sale_date with the date it denotes, or NULL.
SELECT sale_date,
       CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(substr(s, 1, 10), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(s, '%d-%m-%Y') AS DATE)
       END AS obs_date
FROM (SELECT DISTINCT sale_date, regexp_replace(sale_date, '^\s+|\s+$', '', 'g') AS s FROM workbook_rows)
