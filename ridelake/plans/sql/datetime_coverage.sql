-- Rows, date range and key uniqueness of the booked-minute dimension.
WITH d AS (SELECT strftime(date, '%Y%m%d') || substr(time, 1, 2) || substr(time, 4, 2) AS k, min(date) AS date
           FROM silver WHERE date IS NOT NULL AND time IS NOT NULL GROUP BY 1)
SELECT count(*) AS rows, min(date) AS first_date, max(date) AS last_date, count(DISTINCT k) AS distinct_keys,
  count(*) - count(DISTINCT k) AS duplicate_keys FROM d
