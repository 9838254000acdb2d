-- Bookings naming an unscheduled flight, plus a count of bookings naming none.
WITH b AS (SELECT DISTINCT * FROM reservations)
SELECT booking_reference, flight_number, departure_time, 'orphan' AS status, CAST(1 AS BIGINT) AS bookings FROM b
WHERE flight_number IS NOT NULL AND departure_time IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM flightschedule f WHERE f.flight_number = b.flight_number AND f.departure_time = b.departure_time)
UNION ALL
SELECT NULL, NULL, NULL, 'no_flight', count(*) FILTER (WHERE flight_number IS NULL OR departure_time IS NULL) FROM b
