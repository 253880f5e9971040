-- Customers with a flagged ride per month and those who ride again the next month; unknown for the last month.
WITH active AS (
  SELECT DISTINCT customer_id, year(date) * 12 + month(date) - 1 AS m FROM silver
  WHERE lower(booking_status) LIKE '%complete%' AND date IS NOT NULL AND time IS NOT NULL AND customer_id <> 'nan'),
months AS (
  SELECT a.m, count(*) AS customers,
    CASE WHEN a.m < (SELECT max(m) FROM active) THEN count(n.customer_id) END AS again
  FROM active a LEFT JOIN active n ON n.customer_id = a.customer_id AND n.m = a.m + 1 GROUP BY a.m)
SELECT CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, customers, again AS "returning",
  round(again * 100.0 / customers, 2) AS returning_pct
FROM months
