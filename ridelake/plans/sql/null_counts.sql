-- Per raw column: missing values (NULL or a missing token) and their share.
SELECT 'booking_date' AS column_name, count(*) FILTER (WHERE (booking_date IS NULL OR booking_date IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (booking_date IS NULL OR booking_date IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'booking_time' AS column_name, count(*) FILTER (WHERE (booking_time IS NULL OR booking_time IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (booking_time IS NULL OR booking_time IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'booking_id' AS column_name, count(*) FILTER (WHERE (booking_id IS NULL OR booking_id IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (booking_id IS NULL OR booking_id IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'booking_status' AS column_name, count(*) FILTER (WHERE (booking_status IS NULL OR booking_status IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (booking_status IS NULL OR booking_status IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'vehicle_type' AS column_name, count(*) FILTER (WHERE (vehicle_type IS NULL OR vehicle_type IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (vehicle_type IS NULL OR vehicle_type IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'pickup_location' AS column_name, count(*) FILTER (WHERE (pickup_location IS NULL OR pickup_location IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (pickup_location IS NULL OR pickup_location IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'drop_location' AS column_name, count(*) FILTER (WHERE (drop_location IS NULL OR drop_location IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (drop_location IS NULL OR drop_location IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'avg_vtat' AS column_name, count(*) FILTER (WHERE (avg_vtat IS NULL OR avg_vtat IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (avg_vtat IS NULL OR avg_vtat IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'avg_ctat' AS column_name, count(*) FILTER (WHERE (avg_ctat IS NULL OR avg_ctat IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (avg_ctat IS NULL OR avg_ctat IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'cancelled_rides_by_customer' AS column_name, count(*) FILTER (WHERE (cancelled_rides_by_customer IS NULL OR cancelled_rides_by_customer IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (cancelled_rides_by_customer IS NULL OR cancelled_rides_by_customer IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'reason_for_cancelling_by_customer' AS column_name, count(*) FILTER (WHERE (reason_for_cancelling_by_customer IS NULL OR reason_for_cancelling_by_customer IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (reason_for_cancelling_by_customer IS NULL OR reason_for_cancelling_by_customer IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'cancelled_rides_by_driver' AS column_name, count(*) FILTER (WHERE (cancelled_rides_by_driver IS NULL OR cancelled_rides_by_driver IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (cancelled_rides_by_driver IS NULL OR cancelled_rides_by_driver IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'driver_cancellation_reason' AS column_name, count(*) FILTER (WHERE (driver_cancellation_reason IS NULL OR driver_cancellation_reason IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (driver_cancellation_reason IS NULL OR driver_cancellation_reason IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'incomplete_rides' AS column_name, count(*) FILTER (WHERE (incomplete_rides IS NULL OR incomplete_rides IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (incomplete_rides IS NULL OR incomplete_rides IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'incomplete_rides_reason' AS column_name, count(*) FILTER (WHERE (incomplete_rides_reason IS NULL OR incomplete_rides_reason IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (incomplete_rides_reason IS NULL OR incomplete_rides_reason IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'booking_value' AS column_name, count(*) FILTER (WHERE (booking_value IS NULL OR booking_value IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (booking_value IS NULL OR booking_value IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'ride_distance' AS column_name, count(*) FILTER (WHERE (ride_distance IS NULL OR ride_distance IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (ride_distance IS NULL OR ride_distance IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'driver_ratings' AS column_name, count(*) FILTER (WHERE (driver_ratings IS NULL OR driver_ratings IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (driver_ratings IS NULL OR driver_ratings IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'customer_rating' AS column_name, count(*) FILTER (WHERE (customer_rating IS NULL OR customer_rating IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (customer_rating IS NULL OR customer_rating IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'payment_method' AS column_name, count(*) FILTER (WHERE (payment_method IS NULL OR payment_method IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (payment_method IS NULL OR payment_method IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'source_file' AS column_name, count(*) FILTER (WHERE (source_file IS NULL OR source_file IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) AS missing, count(*) FILTER (WHERE (source_file IS NULL OR source_file IN ('', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None', 'n/a', 'N/A', '#N/A', '<NA>', '-nan'))) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'line_no' AS column_name, count(*) FILTER (WHERE (line_no IS NULL)) AS missing, count(*) FILTER (WHERE (line_no IS NULL)) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
UNION ALL
SELECT 'received_at' AS column_name, count(*) FILTER (WHERE (received_at IS NULL)) AS missing, count(*) FILTER (WHERE (received_at IS NULL)) * 100.0 / nullif(count(*), 0) AS pct FROM ride_bookings
