-- Row counts of the five star tables, derived from silver.
SELECT 'dim_datetime' AS table_name, count(DISTINCT strftime(date, '%Y%m%d') || substr(time, 1, 5)) AS rows
  FROM silver WHERE date IS NOT NULL AND time IS NOT NULL
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM silver
UNION ALL SELECT 'dim_location', count(DISTINCT l) FROM (SELECT pickup_location AS l FROM silver UNION ALL SELECT drop_location FROM silver)
UNION ALL SELECT 'dim_ride', count(*) FROM (SELECT DISTINCT vehicle_type, booking_status, payment_method,
  reason_for_cancelling_by_customer, driver_cancellation_reason, incomplete_rides_reason, avg_vtat, avg_ctat FROM silver)
UNION ALL SELECT 'fact_rides', count(*) FROM silver
