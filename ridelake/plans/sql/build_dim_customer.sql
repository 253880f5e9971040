-- One row per customer with the earliest booking date.
SELECT customer_id, min(date) AS first_ride_date FROM silver GROUP BY 1
