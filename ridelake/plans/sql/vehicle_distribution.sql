-- Lines per non-NULL vehicle type.
SELECT vehicle_type, count(*) AS rides FROM raw_lines WHERE vehicle_type IS NOT NULL GROUP BY 1
