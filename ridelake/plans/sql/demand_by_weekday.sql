-- Completed lines per weekday, all seven days.
SELECT d.iso_weekday, d.weekday_name, coalesce(c.n, 0) AS completed
FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
             (6, 'Saturday'), (7, 'Sunday')) AS d(iso_weekday, weekday_name)
LEFT JOIN (SELECT isodow(date) AS wd, count(*) AS n FROM raw_lines
           WHERE booking_status = 'Completed' AND date IS NOT NULL GROUP BY 1) c ON c.wd = d.iso_weekday
