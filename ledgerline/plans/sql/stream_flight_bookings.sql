-- Distinct tickets per flight named by their booking.
SELECT r.flight_number, r.departure_time, count(*) AS tickets
FROM (SELECT DISTINCT * FROM reservation_passengers) t JOIN (SELECT DISTINCT * FROM reservations) r USING (booking_reference)
WHERE r.flight_number IS NOT NULL AND r.departure_time IS NOT NULL
GROUP BY 1, 2
