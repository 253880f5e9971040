-- Silver bookings with their chronological position.
SELECT booking_id, date, time,
  row_number() OVER (ORDER BY date ASC NULLS LAST, time ASC NULLS LAST, booking_id) AS position
FROM silver
