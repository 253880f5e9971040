-- Completed silver rides with a fare above 1,400.
SELECT booking_id, booking_value, ride_distance, vehicle_type
FROM silver WHERE booking_status = 'Completed' AND booking_value > 1400
