-- Each distinct raw total with the amount it denotes, or NULL.
SELECT total,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(t AS DOUBLE))
            THEN TRY_CAST(t AS DOUBLE) END AS value
FROM (SELECT DISTINCT total, regexp_replace(total, '^\s+|\s+$', '', 'g') AS t FROM workbook_rows)
