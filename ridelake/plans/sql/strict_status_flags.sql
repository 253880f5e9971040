-- Status flags by exact status.
SELECT booking_id,
  CASE WHEN booking_status = 'Completed' THEN 'Yes' ELSE 'No' END AS is_complete,
  CASE WHEN booking_status IN ('Cancelled by Driver', 'Cancelled by Customer') THEN 'Yes' ELSE 'No' END AS is_cancelled,
  CASE WHEN booking_status = 'Incomplete' THEN 'Yes' ELSE 'No' END AS is_incomplete
FROM silver
