-- Rows, duplicate IDs, distinct statuses and cancellations of raw and silver.
WITH r AS (SELECT count(*) AS n, count(*) - count(DISTINCT coalesce(booking_id, chr(0))) AS dup,
                  count(DISTINCT booking_status) AS st,
                  count(*) FILTER (WHERE booking_status LIKE '%Cancel%') AS canc FROM raw_lines),
     s AS (SELECT count(*) AS n, count(*) - count(DISTINCT coalesce(booking_id, chr(0))) AS dup,
                  count(DISTINCT booking_status) AS st,
                  count(*) FILTER (WHERE booking_status LIKE '%Cancel%') AS canc FROM silver),
     m AS (SELECT 'rows' AS metric, r.n AS raw, s.n AS silver FROM r, s
           UNION ALL SELECT 'duplicate_ids', r.dup, s.dup FROM r, s
           UNION ALL SELECT 'distinct_statuses', r.st, s.st FROM r, s
           UNION ALL SELECT 'cancellations', r.canc, s.canc FROM r, s)
SELECT metric, raw, silver, raw - silver AS difference, (raw - silver) * 100.0 / nullif(raw, 0) AS pct FROM m
