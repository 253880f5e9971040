-- Equal-width histogram of completed-line booking_value, 100 bins, zero-filled.
WITH v AS (SELECT booking_value AS v FROM raw_lines WHERE booking_status = 'Completed' AND booking_value IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v HAVING count(*) > 0),
c AS (SELECT least(CAST(floor((v - lo) * 100 / (hi - lo)) AS INT) + 1, 100) AS bin, count(*) AS n FROM v, b GROUP BY 1)
SELECT CAST(s.bin AS INT) AS bin, b.lo + (s.bin - 1) * (b.hi - b.lo) / 100 AS lower, b.lo + s.bin * (b.hi - b.lo) / 100 AS upper,
  coalesce(c.n, 0) AS rides
FROM b, (SELECT range AS bin FROM range(1, 100 + 1)) s LEFT JOIN c ON c.bin = s.bin
