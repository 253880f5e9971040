-- Busiest hour (earliest on ties) of each of the five pickups with the most lines.
WITH top AS (SELECT pickup_location FROM raw_lines WHERE pickup_location IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5),
     c AS (SELECT pickup_location, hour, count(*) AS rides FROM raw_lines
           WHERE hour IS NOT NULL AND pickup_location IN (SELECT pickup_location FROM top) GROUP BY 1, 2)
SELECT pickup_location, hour AS peak_hour, rides FROM c
QUALIFY row_number() OVER (PARTITION BY pickup_location ORDER BY rides DESC, hour) = 1
