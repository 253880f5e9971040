-- Twelve post-load metrics of the star, derived from silver.
SELECT 'fact_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM silver
UNION ALL SELECT 'flag_complete', count(*) FILTER (WHERE lower(booking_status) LIKE '%complete%') FROM silver
UNION ALL SELECT 'flag_cancelled', count(*) FILTER (WHERE lower(booking_status) LIKE '%cancel%') FROM silver
UNION ALL SELECT 'flag_incomplete', count(*) FILTER (WHERE lower(booking_status) LIKE '%incomplete%') FROM silver
UNION ALL SELECT 'dim_datetime_rows', count(DISTINCT strftime(date, '%Y%m%d') || substr(time, 1, 5)) FROM silver
  WHERE date IS NOT NULL AND time IS NOT NULL
UNION ALL SELECT 'dim_customer_rows', count(DISTINCT customer_id) FROM silver
UNION ALL SELECT 'dim_location_rows', count(DISTINCT l) FROM (SELECT pickup_location AS l FROM silver UNION ALL SELECT drop_location FROM silver)
UNION ALL SELECT 'dim_ride_rows', count(*) FROM (SELECT DISTINCT vehicle_type, booking_status, payment_method,
  reason_for_cancelling_by_customer, driver_cancellation_reason, incomplete_rides_reason, avg_vtat, avg_ctat FROM silver)
UNION ALL SELECT 'total_amount', CAST(sum(booking_value) AS DOUBLE) FROM silver
UNION ALL SELECT 'total_distance', sum(ride_distance) FROM silver
UNION ALL SELECT 'avg_driver_rating', avg(driver_ratings) FROM silver
UNION ALL SELECT 'avg_customer_rating', avg(customer_rating) FROM silver
