-- One KPI row over all bookings; "completed" is the exact status here.
SELECT
  count(*) AS rides,
  count(*) FILTER (WHERE booking_status = 'Completed') AS completed,
  count(*) FILTER (WHERE booking_status <> 'Completed') AS not_completed,
  round(count(*) FILTER (WHERE booking_status = 'Completed') * 100.0 / nullif(count(*), 0), 2) AS completion_pct,
  round(coalesce(sum(booking_value) FILTER (WHERE booking_status = 'Completed'), 0), 2) AS revenue,
  round(avg(booking_value) FILTER (WHERE booking_status = 'Completed'), 2) AS avg_ticket,
  round(coalesce(sum(ride_distance) FILTER (WHERE booking_status = 'Completed'), 0), 2) AS total_km,
  round(avg(ride_distance) FILTER (WHERE booking_status = 'Completed'), 2) AS avg_km,
  round(avg(driver_ratings) FILTER (WHERE booking_status = 'Completed'), 2) AS avg_rating,
  round(sum(booking_value) FILTER (WHERE booking_status = 'Completed')
        / nullif(sum(ride_distance) FILTER (WHERE booking_status = 'Completed'), 0), 2) AS revenue_per_km
FROM silver
