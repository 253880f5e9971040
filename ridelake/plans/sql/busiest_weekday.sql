-- The weekday with the most lines; ties go to the earlier weekday.
SELECT dayname(date) AS weekday_name, count(*) AS rides FROM raw_lines WHERE date IS NOT NULL
GROUP BY isodow(date), 1 ORDER BY 2 DESC, isodow(date) LIMIT 1
