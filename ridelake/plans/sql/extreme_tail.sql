-- The 0.999 quantile, values above it and the maximum, over completed lines.
WITH v AS (SELECT 'booking_value' AS measure, booking_value AS v FROM raw_lines WHERE booking_status = 'Completed'
           UNION ALL
           SELECT 'avg_vtat', avg_vtat FROM raw_lines WHERE booking_status = 'Completed'),
     q AS (SELECT measure, quantile_cont(v, 0.999) AS t FROM v WHERE v IS NOT NULL GROUP BY 1)
SELECT q.measure, q.t AS threshold, count(*) FILTER (WHERE v.v > q.t) AS above, max(v.v) AS max
FROM q JOIN v ON v.measure = q.measure
GROUP BY 1, 2
