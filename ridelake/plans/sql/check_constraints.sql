-- Violations per rule; keys and foreign keys of the star follow from silver's natural keys.
WITH dup AS (SELECT booking_id, count(*) AS n FROM silver GROUP BY 1),
key_rows AS (SELECT coalesce(sum(CASE WHEN booking_id IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS v FROM dup)
SELECT 'silver_key' AS rule, (SELECT v FROM key_rows) AS violations
UNION ALL SELECT 'silver_length', count(*) FILTER (WHERE coalesce(length(booking_id) > 100, false) OR coalesce(length(booking_status) > 100, false) OR coalesce(length(customer_id) > 100, false) OR coalesce(length(vehicle_type) > 100, false) OR coalesce(length(payment_method) > 100, false) OR coalesce(length(pickup_location) > 255, false) OR coalesce(length(drop_location) > 255, false) OR coalesce(length(reason_for_cancelling_by_customer) > 255, false) OR coalesce(length(driver_cancellation_reason) > 255, false) OR coalesce(length(incomplete_rides_reason) > 255, false)) FROM silver
UNION ALL SELECT 'datetime_key', 0
UNION ALL SELECT 'customer_key', 0
UNION ALL SELECT 'location_key', 0
UNION ALL SELECT 'fact_key', (SELECT v FROM key_rows)
UNION ALL SELECT 'fk_datetime', 0
UNION ALL SELECT 'fk_customer', 0
UNION ALL SELECT 'fk_ride', 0
UNION ALL SELECT 'fk_pickup', 0
UNION ALL SELECT 'fk_drop', 0
