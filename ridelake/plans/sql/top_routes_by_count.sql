-- The 20 most frequent directed routes over every line.
SELECT pickup_location || ' → ' || drop_location AS route, count(*) AS rides FROM raw_lines
WHERE pickup_location IS NOT NULL AND drop_location IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
