-- Distinct combinations of eight ride attributes.
SELECT DISTINCT vehicle_type, booking_status, payment_method, reason_for_cancelling_by_customer,
  driver_cancellation_reason, incomplete_rides_reason, avg_vtat, avg_ctat
FROM silver
