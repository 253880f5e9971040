-- Completed-fare statistics before and after cleaning with percent change.
WITH r AS (SELECT max(booking_value) AS mx, avg(booking_value) AS mn, quantile_cont(booking_value, 0.5) AS md,
                  stddev_samp(booking_value) AS sd
           FROM raw_lines WHERE booking_status = 'Completed' AND booking_value IS NOT NULL),
     s AS (SELECT max(v) AS mx, avg(v) AS mn, quantile_cont(v, 0.5) AS md, stddev_samp(v) AS sd
           FROM (SELECT CAST(booking_value AS DOUBLE) AS v FROM silver
                 WHERE booking_status = 'Completed' AND booking_value IS NOT NULL)),
     m AS (SELECT 'max' AS statistic, r.mx AS raw, s.mx AS silver FROM r, s
           UNION ALL SELECT 'mean', r.mn, s.mn FROM r, s
           UNION ALL SELECT 'median', r.md, s.md FROM r, s
           UNION ALL SELECT 'stddev', r.sd, s.sd FROM r, s)
SELECT statistic, raw, silver, (silver - raw) * 100.0 / nullif(raw, 0) AS change_pct FROM m
