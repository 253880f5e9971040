-- The ten completed lines with the longest vehicle wait; ties by file order.
SELECT source_file, line_no, avg_vtat, booking_value, ride_distance, substr(pickup_location, 1, 30) AS pickup_30
FROM raw_lines WHERE booking_status = 'Completed' AND avg_vtat IS NOT NULL
ORDER BY avg_vtat DESC, received_at, source_file, line_no LIMIT 10
