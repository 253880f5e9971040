-- Silver values checked against the data dictionary's rules, per column and rule.
WITH long AS (
  SELECT 'date' AS column_name, CAST(date AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'time' AS column_name, CAST(time AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'booking_id' AS column_name, CAST(booking_id AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'booking_status' AS column_name, CAST(booking_status AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'vehicle_type' AS column_name, CAST(vehicle_type AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'pickup_location' AS column_name, CAST(pickup_location AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'drop_location' AS column_name, CAST(drop_location AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'avg_vtat' AS column_name, CAST(avg_vtat AS VARCHAR) AS t, CAST(avg_vtat AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'avg_ctat' AS column_name, CAST(avg_ctat AS VARCHAR) AS t, CAST(avg_ctat AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'reason_for_cancelling_by_customer' AS column_name, CAST(reason_for_cancelling_by_customer AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'driver_cancellation_reason' AS column_name, CAST(driver_cancellation_reason AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'incomplete_rides_reason' AS column_name, CAST(incomplete_rides_reason AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'booking_value' AS column_name, CAST(booking_value AS VARCHAR) AS t, CAST(booking_value AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'ride_distance' AS column_name, CAST(ride_distance AS VARCHAR) AS t, CAST(ride_distance AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'driver_ratings' AS column_name, CAST(driver_ratings AS VARCHAR) AS t, CAST(driver_ratings AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'customer_rating' AS column_name, CAST(customer_rating AS VARCHAR) AS t, CAST(customer_rating AS DOUBLE) AS x FROM silver
  UNION ALL SELECT 'payment_method' AS column_name, CAST(payment_method AS VARCHAR) AS t, CAST(NULL AS DOUBLE) AS x FROM silver
), rules AS (
  SELECT d.column_name, 'required' AS rule, count(*) FILTER (WHERE l.t IS NULL) AS violations
  FROM booking_dictionary d JOIN long l USING (column_name) WHERE d.required GROUP BY 1
  UNION ALL
  SELECT d.column_name, 'max_length', count(*) FILTER (WHERE length(l.t) > d.max_length)
  FROM booking_dictionary d JOIN long l USING (column_name)
  WHERE d.data_type = 'VARCHAR' AND d.max_length IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT d.column_name, 'numeric',
    count(*) FILTER (WHERE round(abs(l.x), d.num_scale) >= power(10, d.num_precision - coalesce(d.num_scale, 0)))
  FROM booking_dictionary d JOIN long l USING (column_name)
  WHERE d.data_type = 'NUMERIC' AND d.num_precision IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT column_name, 'key', sum(CASE WHEN t IS NULL OR n > 1 THEN n ELSE 0 END)
  FROM (SELECT d.column_name, l.t, count(*) AS n FROM booking_dictionary d JOIN long l USING (column_name)
        WHERE d.is_key GROUP BY 1, 2)
  GROUP BY 1
)
SELECT column_name, rule, CAST(violations AS BIGINT) AS violations FROM rules
