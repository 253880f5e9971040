-- Lines beyond the first per booking ID, as stored and with quotes removed (missing IDs one key).
SELECT count(*) AS rows,
  count(*) - count(DISTINCT coalesce(booking_id, chr(0))) AS duplicates_raw,
  count(*) - count(DISTINCT coalesce(replace(booking_id, '"', ''), 'nan')) AS duplicates_clean
FROM raw_lines
