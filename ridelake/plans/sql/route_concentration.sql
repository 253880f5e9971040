-- Distinct routes, routes seen once, and the top ten routes' share of all lines.
WITH r AS (SELECT pickup_location, drop_location, count(*) AS n FROM raw_lines
           WHERE pickup_location IS NOT NULL AND drop_location IS NOT NULL GROUP BY 1, 2)
SELECT count(*) AS routes, count(*) FILTER (WHERE n = 1) AS routes_seen_once,
  (SELECT sum(n) FROM (SELECT n FROM r ORDER BY n DESC LIMIT 10)) * 100.0 / (SELECT count(*) FROM raw_lines) AS top10_pct
FROM r
