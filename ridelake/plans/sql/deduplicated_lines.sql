-- The first line per booking in file order, with tokens as NULL, quotes
-- stripped from IDs and measures, date and time parsed strictly.
WITH lines AS (
  SELECT
    CASE WHEN booking_id IS NULL OR booking_id IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN 'nan' ELSE replace(booking_id, '"', '') END AS booking_id,
    CASE WHEN customer_id IS NULL OR customer_id IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN 'nan' ELSE replace(customer_id, '"', '') END AS customer_id,
    CASE WHEN booking_status IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE booking_status END AS booking_status,
    CASE WHEN vehicle_type IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE vehicle_type END AS vehicle_type,
    CASE WHEN pickup_location IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE pickup_location END AS pickup_location,
    CASE WHEN drop_location IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE drop_location END AS drop_location,
    CASE WHEN reason_for_cancelling_by_customer IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE reason_for_cancelling_by_customer END AS reason_for_cancelling_by_customer,
    CASE WHEN driver_cancellation_reason IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE driver_cancellation_reason END AS driver_cancellation_reason,
    CASE WHEN incomplete_rides_reason IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE incomplete_rides_reason END AS incomplete_rides_reason,
    CASE WHEN payment_method IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE payment_method END AS payment_method,
    CASE WHEN booking_date IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE booking_date END AS booking_date,
    CASE WHEN booking_time IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE booking_time END AS booking_time,
    CASE WHEN regexp_full_match(CASE WHEN avg_vtat IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE avg_vtat END, '-?[0-9]+(\.[0-9]+)?') THEN CAST(CASE WHEN avg_vtat IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE avg_vtat END AS DOUBLE) END AS avg_vtat,
    CASE WHEN regexp_full_match(CASE WHEN avg_ctat IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE avg_ctat END, '-?[0-9]+(\.[0-9]+)?') THEN CAST(CASE WHEN avg_ctat IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE avg_ctat END AS DOUBLE) END AS avg_ctat,
    CASE WHEN regexp_full_match(CASE WHEN booking_value IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE booking_value END, '-?[0-9]+(\.[0-9]+)?') THEN CAST(CASE WHEN booking_value IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE booking_value END AS DOUBLE) END AS booking_value,
    CASE WHEN regexp_full_match(CASE WHEN ride_distance IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE ride_distance END, '-?[0-9]+(\.[0-9]+)?') THEN CAST(CASE WHEN ride_distance IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE ride_distance END AS DOUBLE) END AS ride_distance,
    CASE WHEN regexp_full_match(CASE WHEN driver_ratings IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE driver_ratings END, '-?[0-9]+(\.[0-9]+)?') THEN CAST(CASE WHEN driver_ratings IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE driver_ratings END AS DOUBLE) END AS driver_ratings,
    CASE WHEN regexp_full_match(CASE WHEN customer_rating IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE customer_rating END, '-?[0-9]+(\.[0-9]+)?') THEN CAST(CASE WHEN customer_rating IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan') THEN NULL ELSE customer_rating END AS DOUBLE) END AS customer_rating,
    received_at,
    source_file,
    line_no
  FROM ride_bookings
), firsts AS (
  SELECT * FROM lines
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY received_at, source_file, line_no) = 1
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(booking_date AS DATE) END AS date,
    CASE WHEN regexp_full_match(booking_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
          AND CAST(split_part(booking_time, ':', 1) AS INT) < 24
          AND CAST(split_part(booking_time, ':', 2) AS INT) < 60
          AND CAST(split_part(booking_time, ':', 3) AS INT) < 60
         THEN lpad(split_part(booking_time, ':', 1), 2, '0') || ':' || lpad(split_part(booking_time, ':', 2), 2, '0')
              || ':' || lpad(split_part(booking_time, ':', 3), 2, '0') END AS time
  FROM firsts
)
SELECT * FROM parsed
