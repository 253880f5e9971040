-- Places of silver merged with the latest region and zone reported per exact name.
WITH cur AS (SELECT DISTINCT l AS location_name FROM (SELECT pickup_location AS l FROM silver
                                                       UNION ALL SELECT drop_location FROM silver)
             WHERE l IS NOT NULL),
inc AS (SELECT location_name, region, zone FROM place_updates
        QUALIFY row_number() OVER (PARTITION BY location_name
                                   ORDER BY changed_at DESC, region DESC NULLS LAST, zone DESC NULLS LAST) = 1)
SELECT coalesce(i.location_name, c.location_name) AS location_name, i.region, i.zone
FROM cur c FULL OUTER JOIN inc i ON i.location_name = c.location_name
