-- Every booking per vehicle type; money and distance over flagged rides.
SELECT vehicle_type, count(*) AS rides,
  count(*) FILTER (WHERE lower(booking_status) LIKE '%complete%') AS completed,
  round(count(*) FILTER (WHERE lower(booking_status) LIKE '%complete%') * 100.0 / count(*), 2) AS completion_pct,
  round(coalesce(sum(booking_value) FILTER (WHERE lower(booking_status) LIKE '%complete%'), 0), 2) AS revenue,
  round(avg(booking_value) FILTER (WHERE lower(booking_status) LIKE '%complete%'), 2) AS avg_ticket,
  round(avg(ride_distance) FILTER (WHERE lower(booking_status) LIKE '%complete%'), 2) AS avg_km,
  round(avg(driver_ratings), 2) AS avg_rating,
  round(coalesce(sum(booking_value) FILTER (WHERE lower(booking_status) LIKE '%complete%'), 0)
        / nullif(sum(ride_distance) FILTER (WHERE lower(booking_status) LIKE '%complete%'), 0), 2) AS revenue_per_km
FROM silver
GROUP BY 1
