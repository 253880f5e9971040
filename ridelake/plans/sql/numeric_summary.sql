-- Fare and vehicle-wait summary over completed lines.
SELECT measure, count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
  quantile_cont(v, 0.5) AS median, stddev_samp(v) AS stddev,
  quantile_cont(v, 0.99) AS p99, quantile_cont(v, 0.999) AS p999
FROM (SELECT 'booking_value' AS measure, booking_value AS v FROM raw_lines WHERE booking_status = 'Completed'
      UNION ALL
      SELECT 'avg_vtat', avg_vtat FROM raw_lines WHERE booking_status = 'Completed')
WHERE v IS NOT NULL
GROUP BY 1
