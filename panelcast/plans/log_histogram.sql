-- requires: weekly_panel
WITH x AS (SELECT ln(1 + value) AS x FROM weekly_panel WHERE value > -1),
     b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 60 AS w FROM x),
     binned AS (SELECT CASE WHEN b.w > 0 THEN least(CAST(floor((x.x - b.lo) / b.w) AS INTEGER) + 1, 60) ELSE 1 END AS bin
                FROM x, b)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS n
FROM range(1, 61) g(bin), b
WHERE b.hi IS NOT NULL
