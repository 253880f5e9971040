-- Non-completed bookings by status and reasons with the estimated loss.
WITH sub AS (SELECT * FROM silver WHERE booking_status <> 'Completed'),
     flagged_mean AS (SELECT avg(booking_value) AS m FROM silver WHERE lower(booking_status) LIKE '%complete%')
SELECT booking_status AS status,
  coalesce(driver_cancellation_reason, 'N/A') AS driver_reason,
  coalesce(reason_for_cancelling_by_customer, 'N/A') AS customer_reason,
  count(*) AS rides,
  round(count(*) * 100.0 / (SELECT count(*) FROM sub), 2) AS share_pct,
  round(avg(avg_vtat), 2) AS avg_vtat, round(avg(avg_ctat), 2) AS avg_ctat,
  round(count(*) * (SELECT m FROM flagged_mean), 2) AS estimated_loss
FROM sub
GROUP BY 1, 2, 3
