-- Flagged rides and revenue per directed route and hour of day.
SELECT pickup_location AS origin, drop_location AS destination, CAST(substr(time, 1, 2) AS INT) AS hour,
  count(*) AS rides, round(sum(booking_value), 2) AS revenue
FROM silver
WHERE lower(booking_status) LIKE '%complete%' AND date IS NOT NULL AND time IS NOT NULL
  AND pickup_location IS NOT NULL AND drop_location IS NOT NULL
GROUP BY 1, 2, 3
