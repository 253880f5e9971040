-- Lines and completed lines per valid hour.
SELECT hour, count(*) AS rides, count(*) FILTER (WHERE booking_status = 'Completed') AS completed
FROM raw_lines WHERE hour IS NOT NULL GROUP BY 1
