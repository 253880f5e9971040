-- The 10 directed routes with the highest flagged revenue, unrounded.
SELECT pickup_location AS origin, drop_location AS destination, count(*) AS rides,
  CAST(sum(booking_value) AS DOUBLE) AS revenue, CAST(avg(booking_value) AS DOUBLE) AS avg_ticket,
  avg(ride_distance) AS avg_km
FROM silver
WHERE lower(booking_status) LIKE '%complete%' AND pickup_location IS NOT NULL AND drop_location IS NOT NULL
GROUP BY 1, 2
ORDER BY sum(booking_value) DESC, origin, destination
LIMIT 10
