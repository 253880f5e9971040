-- Count and shares of each non-NULL status over every line.
SELECT booking_status, count(*) AS rides,
  count(*) * 100.0 / (SELECT count(booking_status) FROM raw_lines) AS pct_known,
  count(*) * 100.0 / (SELECT count(*) FROM raw_lines) AS pct_all
FROM raw_lines WHERE booking_status IS NOT NULL GROUP BY 1
