-- Quartiles and whiskers of four measures over completed lines.
WITH v AS (
  SELECT m.measure, CASE m.measure WHEN 'avg_vtat' THEN avg_vtat WHEN 'avg_ctat' THEN avg_ctat
                                   WHEN 'booking_value' THEN booking_value ELSE ride_distance END AS v
  FROM raw_lines, (VALUES ('avg_vtat'), ('avg_ctat'), ('booking_value'), ('ride_distance')) AS m(measure)
  WHERE booking_status = 'Completed'),
q AS (SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v WHERE v IS NOT NULL GROUP BY 1)
SELECT q.measure, q.q1, q.median, q.q3,
  min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q JOIN v ON v.measure = q.measure
GROUP BY 1, 2, 3, 4
