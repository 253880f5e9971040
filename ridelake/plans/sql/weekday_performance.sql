-- Flagged rides with a booked minute, per ISO weekday.
SELECT isodow(date) AS iso_weekday, dayname(date) AS weekday_name,
  CASE WHEN isodow(date) >= 6 THEN 'Yes' ELSE 'No' END AS is_weekend,
  count(*) AS rides, round(sum(booking_value), 2) AS revenue, round(avg(booking_value), 2) AS avg_ticket,
  round(avg(ride_distance), 2) AS avg_km, round(avg(driver_ratings), 2) AS avg_rating
FROM silver
WHERE lower(booking_status) LIKE '%complete%' AND date IS NOT NULL AND time IS NOT NULL
GROUP BY 1, 2, 3
