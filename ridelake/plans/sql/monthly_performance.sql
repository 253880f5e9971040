-- Flagged rides with a booked minute, per calendar month.
SELECT year(date) AS year, quarter(date) AS quarter, month(date) AS month, monthname(date) AS month_name,
  count(*) AS rides, count(*) AS completed,
  round(sum(booking_value), 2) AS revenue, round(avg(booking_value), 2) AS avg_ticket,
  round(sum(ride_distance), 2) AS total_km, round(avg(driver_ratings), 2) AS avg_rating
FROM silver
WHERE lower(booking_status) LIKE '%complete%' AND date IS NOT NULL AND time IS NOT NULL
GROUP BY 1, 2, 3, 4
