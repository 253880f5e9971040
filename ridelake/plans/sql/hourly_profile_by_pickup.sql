-- Lines per hour 0-23 for each of the five pickups with the most lines.
WITH top AS (SELECT pickup_location FROM raw_lines WHERE pickup_location IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5),
     hours AS (SELECT range AS hour FROM range(24))
SELECT t.pickup_location, CAST(h.hour AS INT) AS hour,
  (SELECT count(*) FROM raw_lines r WHERE r.pickup_location = t.pickup_location AND r.hour = h.hour) AS rides
FROM top t, hours h
