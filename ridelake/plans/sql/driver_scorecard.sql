-- Offers and rides per driver; a booking belongs to the last driver who accepted it.
WITH offers AS (SELECT DISTINCT booking_id, offer_no, driver_id, coalesce(lower(answer) = 'accepted', false) AS took FROM driver_offers),
owned AS (
  SELECT o.driver_id, s.* FROM silver s JOIN (
    SELECT * FROM offers WHERE took QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY offer_no DESC) = 1) o
  ON o.booking_id = s.booking_id),
made AS (SELECT driver_id, count(*) AS offers, count(*) FILTER (took) AS accepted FROM offers GROUP BY driver_id),
rode AS (
  SELECT driver_id, count(*) AS rides, count(*) FILTER (booking_status = 'Completed') AS completed,
    count(*) FILTER (booking_status = 'Cancelled by Driver') AS cancelled,
    sum(booking_value) FILTER (booking_status = 'Completed') AS revenue,
    avg(driver_ratings) FILTER (booking_status = 'Completed') AS avg_rating
  FROM owned GROUP BY driver_id)
SELECT m.driver_id, offers, accepted, accepted * 100.0 / offers AS acceptance_pct, coalesce(rides, 0) AS rides,
  coalesce(completed, 0) AS completed, coalesce(cancelled, 0) AS cancelled, cancelled * 100.0 / rides AS cancelled_pct,
  coalesce(CAST(revenue AS DOUBLE), 0) AS revenue, avg_rating
FROM made m LEFT JOIN rode r ON r.driver_id IS NOT DISTINCT FROM m.driver_id
