-- The 20 directed routes with the highest flagged revenue.
SELECT pickup_location AS origin, drop_location AS destination, count(*) AS rides,
  round(sum(booking_value), 2) AS revenue, round(avg(booking_value), 2) AS avg_ticket,
  round(avg(ride_distance), 2) AS avg_km,
  round(sum(booking_value) / nullif(sum(ride_distance), 0), 2) AS revenue_per_km,
  round(avg(driver_ratings), 2) AS avg_rating
FROM silver
WHERE lower(booking_status) LIKE '%complete%' AND pickup_location IS NOT NULL AND drop_location IS NOT NULL
GROUP BY 1, 2
ORDER BY sum(booking_value) DESC, origin, destination
LIMIT 20
