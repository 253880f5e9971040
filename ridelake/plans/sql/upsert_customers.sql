-- Customers of the earlier load, merged with all customers: incoming first-ride dates win.
SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
  CASE WHEN n.customer_id IS NOT NULL THEN n.first_ride_date ELSE o.first_ride_date END AS first_ride_date
FROM (SELECT customer_id, min(date) AS first_ride_date FROM silver_earlier GROUP BY 1) o
FULL OUTER JOIN (SELECT customer_id, min(date) AS first_ride_date FROM silver GROUP BY 1) n
  ON n.customer_id = o.customer_id
