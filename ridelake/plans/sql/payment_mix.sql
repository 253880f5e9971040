-- Flagged rides and revenue per payment method with shares.
WITH f AS (SELECT * FROM silver WHERE lower(booking_status) LIKE '%complete%')
SELECT payment_method, count(*) AS rides,
  round(count(*) * 100.0 / (SELECT count(*) FROM f), 2) AS rides_pct,
  round(sum(booking_value), 2) AS revenue,
  round(sum(booking_value) * 100 / nullif((SELECT sum(booking_value) FROM f), 0), 2) AS revenue_pct,
  round(avg(booking_value), 2) AS avg_ticket, round(avg(driver_ratings), 2) AS avg_rating
FROM f
GROUP BY 1
