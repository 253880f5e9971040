-- Headline figures of silver against the raw line count.
SELECT (SELECT count(*) FROM raw_lines) AS raw_rows, count(*) AS silver_rows,
  (SELECT count(*) FROM raw_lines) - count(*) AS removed,
  count(*) FILTER (WHERE booking_status = 'Completed') AS completed,
  count(*) FILTER (WHERE booking_status = 'Completed') * 100.0 / nullif(count(*), 0) AS completed_pct,
  count(*) FILTER (WHERE booking_status = 'Completed' AND booking_value > 1400) AS premium,
  avg(CAST(booking_value AS DOUBLE)) FILTER (WHERE booking_status = 'Completed') AS mean_value,
  avg(ride_distance) FILTER (WHERE booking_status = 'Completed') AS mean_distance
FROM silver
