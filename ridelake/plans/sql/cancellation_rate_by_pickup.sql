-- Per pickup place: bookings, cancellations and no-driver bookings with shares.
SELECT pickup_location, count(*) AS bookings,
  count(*) FILTER (WHERE lower(booking_status) LIKE '%cancel%') AS cancelled,
  count(*) FILTER (WHERE booking_status = 'No Driver Found') AS no_driver,
  round(count(*) FILTER (WHERE lower(booking_status) LIKE '%cancel%') * 100.0 / count(*), 2) AS cancelled_pct,
  round(count(*) FILTER (WHERE booking_status = 'No Driver Found') * 100.0 / count(*), 2) AS no_driver_pct
FROM silver WHERE pickup_location IS NOT NULL
GROUP BY 1
