-- Natural values each fact row leads back to.
SELECT booking_id, customer_id, pickup_location, drop_location, vehicle_type, booking_status, payment_method,
  CASE WHEN date IS NOT NULL AND time IS NOT NULL
       THEN CAST(strftime(date, '%Y%m%d') || substr(time, 1, 2) || substr(time, 4, 2) AS BIGINT) END AS minute_key
FROM silver
