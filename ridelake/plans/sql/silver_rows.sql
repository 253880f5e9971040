-- Silver rows from the deduplicated, parsed lines (relation "parsed"): the
-- 0.999 fare-tail trim on completed rides, then reasons, measure means and the
-- payment mode filled in.
WITH tail AS (
  SELECT quantile_cont(booking_value, 0.999) AS t FROM parsed WHERE booking_status = 'Completed'
), kept AS (
  SELECT p.* FROM parsed p, tail
  WHERE NOT coalesce(p.booking_status = 'Completed' AND p.booking_value > tail.t, false)
), means AS (
  SELECT avg(avg_vtat) AS m_avg_vtat, avg(avg_ctat) AS m_avg_ctat, avg(booking_value) AS m_booking_value, avg(ride_distance) AS m_ride_distance, avg(driver_ratings) AS m_driver_ratings, avg(customer_rating) AS m_customer_rating FROM kept
), pay AS (
  SELECT payment_method AS m_payment FROM kept WHERE payment_method IS NOT NULL
  GROUP BY payment_method ORDER BY count(*) DESC, payment_method LIMIT 1
)
SELECT
  booking_id, date, time, booking_status, customer_id, vehicle_type, pickup_location, drop_location,
  coalesce(avg_vtat, m_avg_vtat) AS avg_vtat,
  coalesce(avg_ctat, m_avg_ctat) AS avg_ctat,
  coalesce(reason_for_cancelling_by_customer, 'Reason Unknown') AS reason_for_cancelling_by_customer,
  coalesce(driver_cancellation_reason, 'Reason Unknown') AS driver_cancellation_reason,
  coalesce(incomplete_rides_reason, 'Reason Unknown') AS incomplete_rides_reason,
  CAST(coalesce(booking_value, m_booking_value) AS DECIMAL(12,2)) AS booking_value,
  coalesce(ride_distance, m_ride_distance) AS ride_distance,
  coalesce(driver_ratings, m_driver_ratings) AS driver_ratings,
  coalesce(customer_rating, m_customer_rating) AS customer_rating,
  coalesce(payment_method, (SELECT m_payment FROM pay)) AS payment_method
FROM kept, means
