-- What the cleaning removed and where it cut the fare tail.
WITH t AS (SELECT quantile_cont(booking_value, 0.999) AS t FROM parsed WHERE booking_status = 'Completed'),
     d AS (SELECT count(*) AS n, max(booking_value) AS mx,
                  count(*) FILTER (WHERE booking_status = 'Completed' AND booking_value > (SELECT t FROM t)) AS cut,
                  max(avg_vtat) FILTER (WHERE NOT coalesce(booking_status = 'Completed'
                                                           AND booking_value > (SELECT t FROM t), false)) AS vt
           FROM parsed)
SELECT (SELECT count(*) FROM ride_bookings) AS raw_rows, d.n AS deduplicated,
  (SELECT count(*) FROM ride_bookings) - d.n AS duplicates_removed, (SELECT t FROM t) AS threshold,
  d.cut AS outliers_removed, d.mx AS max_value_before, d.vt AS max_vtat_after,
  (SELECT count(*) FROM silver) AS silver_rows, d.cut * 100.0 / nullif(d.n, 0) AS pct_trimmed
FROM d
