-- Flagged rides with a booked minute, per hour of day.
SELECT h AS hour,
  CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 17 THEN 'Afternoon'
       WHEN h BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END AS day_period,
  count(*) AS rides, round(sum(booking_value), 2) AS revenue, round(avg(booking_value), 2) AS avg_ticket,
  round(sum(ride_distance), 2) AS total_km, round(avg(driver_ratings), 2) AS avg_rating
FROM (SELECT *, CAST(substr(time, 1, 2) AS INT) AS h FROM silver
      WHERE lower(booking_status) LIKE '%complete%' AND date IS NOT NULL AND time IS NOT NULL)
GROUP BY 1, 2
