-- Flagged rides between regions; places without a reported region are unknown.
WITH latest AS (
  SELECT location_name, nullif(lower(trim(region)), '') AS region FROM place_updates
  QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY changed_at DESC, region DESC NULLS LAST, zone DESC NULLS LAST) = 1)
SELECT coalesce(p.region, 'unknown') AS pickup_region, coalesce(d.region, 'unknown') AS drop_region, count(*) AS rides,
  coalesce(CAST(sum(booking_value) AS DOUBLE), 0) AS revenue, coalesce(sum(ride_distance), 0) AS total_km,
  CAST(sum(booking_value) AS DOUBLE) / nullif(sum(ride_distance), 0) AS revenue_per_km,
  count(*) * 100.0 / sum(count(*)) OVER () AS rides_pct
FROM silver s LEFT JOIN latest p ON p.location_name = s.pickup_location LEFT JOIN latest d ON d.location_name = s.drop_location
WHERE lower(booking_status) LIKE '%complete%' GROUP BY ALL
