-- Silver bookings whose status contains 'Cancel'.
SELECT booking_id, booking_status, reason_for_cancelling_by_customer, driver_cancellation_reason
FROM silver WHERE booking_status LIKE '%Cancel%'
