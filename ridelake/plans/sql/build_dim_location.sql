-- Every place seen as pickup or drop.
SELECT DISTINCT location_name, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS zone
FROM (SELECT pickup_location AS location_name FROM silver UNION ALL SELECT drop_location FROM silver)
WHERE location_name IS NOT NULL
