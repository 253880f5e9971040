-- The ten pickups with the most completed lines.
SELECT pickup_location, count(*) AS completed FROM raw_lines
WHERE booking_status = 'Completed' AND pickup_location IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
