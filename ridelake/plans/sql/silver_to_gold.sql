-- One fact per silver booking with natural keys, measures and substring-based flags.
SELECT booking_id,
  CASE WHEN date IS NOT NULL AND time IS NOT NULL
       THEN CAST(strftime(date, '%Y%m%d') || substr(time, 1, 2) || substr(time, 4, 2) AS BIGINT) END AS minute_key,
  customer_id, pickup_location, drop_location, booking_value AS amount, ride_distance AS distance_km,
  driver_ratings AS driver_rating, customer_rating,
  CASE WHEN ride_distance > 0 THEN CAST(round_even(CAST(booking_value AS DOUBLE) / ride_distance, 2) AS DECIMAL(12,2)) END AS amount_per_km,
  CASE WHEN lower(booking_status) LIKE '%complete%' THEN 'Yes' ELSE 'No' END AS is_complete,
  CASE WHEN lower(booking_status) LIKE '%cancel%' THEN 'Yes' ELSE 'No' END AS is_cancelled,
  CASE WHEN lower(booking_status) LIKE '%incomplete%' THEN 'Yes' ELSE 'No' END AS is_incomplete
FROM silver
