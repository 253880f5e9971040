-- Deduplicated bookings whose non-NULL measures all lie inside the completed-ride IQR fences.
WITH v AS (
  SELECT m.measure, CASE m.measure WHEN 'avg_vtat' THEN avg_vtat WHEN 'avg_ctat' THEN avg_ctat
                                   WHEN 'booking_value' THEN booking_value ELSE ride_distance END AS v
  FROM parsed, (VALUES ('avg_vtat'), ('avg_ctat'), ('booking_value'), ('ride_distance')) AS m(measure)
  WHERE booking_status = 'Completed'),
f AS (SELECT measure, quantile_cont(v, 0.25) - 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS lo,
             quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS hi
      FROM v WHERE v IS NOT NULL GROUP BY 1),
g AS (SELECT max(lo) FILTER (WHERE measure = 'avg_vtat') AS vt_lo, max(hi) FILTER (WHERE measure = 'avg_vtat') AS vt_hi,
             max(lo) FILTER (WHERE measure = 'avg_ctat') AS ct_lo, max(hi) FILTER (WHERE measure = 'avg_ctat') AS ct_hi,
             max(lo) FILTER (WHERE measure = 'booking_value') AS bv_lo, max(hi) FILTER (WHERE measure = 'booking_value') AS bv_hi,
             max(lo) FILTER (WHERE measure = 'ride_distance') AS rd_lo, max(hi) FILTER (WHERE measure = 'ride_distance') AS rd_hi
      FROM f)
SELECT booking_id, avg_vtat, avg_ctat, booking_value, ride_distance
FROM parsed, g
WHERE coalesce(avg_vtat BETWEEN vt_lo AND vt_hi, true) AND coalesce(avg_ctat BETWEEN ct_lo AND ct_hi, true)
  AND coalesce(booking_value BETWEEN bv_lo AND bv_hi, true) AND coalesce(ride_distance BETWEEN rd_lo AND rd_hi, true)
