-- The ten completed lines with the highest fare; ties by file order.
SELECT source_file, line_no, booking_value, ride_distance,
  substr(pickup_location, 1, 20) AS pickup_20, substr(drop_location, 1, 20) AS drop_20
FROM raw_lines WHERE booking_status = 'Completed' AND booking_value IS NOT NULL
ORDER BY booking_value DESC, received_at, source_file, line_no LIMIT 10
