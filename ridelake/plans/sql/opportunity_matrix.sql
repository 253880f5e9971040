-- Weekday by day-period grid of flagged rides; volume term uses integer division.
WITH g AS (
  SELECT dayname(date) AS weekday_name,
    CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning (6-11h)' WHEN h BETWEEN 12 AND 17 THEN 'Afternoon (12-17h)'
         WHEN h BETWEEN 18 AND 23 THEN 'Evening (18-23h)' ELSE 'Night (0-5h)' END AS day_period,
    count(*) AS rides, sum(booking_value) AS rev, avg(booking_value) AS ticket, avg(driver_ratings) AS rating
  FROM (SELECT *, CAST(substr(time, 1, 2) AS INT) AS h FROM silver
        WHERE lower(booking_status) LIKE '%complete%' AND date IS NOT NULL AND time IS NOT NULL)
  GROUP BY 1, 2)
SELECT weekday_name, day_period, rides, round(rev, 2) AS revenue, round(ticket, 2) AS avg_ticket,
  round(rating, 2) AS avg_rating,
  round(50 * (rides // (SELECT max(rides) FROM g)) + 50 * rev / (SELECT max(rev) FROM g), 2) AS score
FROM g
