-- Flagged rated rides per driver-rating band.
WITH r AS (
  SELECT *, CASE WHEN driver_ratings >= 4.5 THEN '5 stars (4.5-5.0)' WHEN driver_ratings >= 4 THEN '4 stars (4.0-4.4)'
                 WHEN driver_ratings >= 3 THEN '3 stars (3.0-3.9)' WHEN driver_ratings >= 2 THEN '2 stars (2.0-2.9)'
                 WHEN driver_ratings >= 1 THEN '1 star (1.0-1.9)' ELSE 'Unrated' END AS rating_band
  FROM silver WHERE lower(booking_status) LIKE '%complete%' AND driver_ratings IS NOT NULL)
SELECT rating_band, count(*) AS rides,
  round(count(*) * 100.0 / (SELECT count(*) FROM r), 2) AS share_pct,
  round(avg(booking_value), 2) AS avg_ticket, round(avg(ride_distance), 2) AS avg_km
FROM r
GROUP BY 1
