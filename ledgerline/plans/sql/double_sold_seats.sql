-- Seats held by two or more distinct tickets on one flight.
SELECT r.flight_number, r.departure_time, rp.seat_number, count(*) AS tickets
FROM (SELECT DISTINCT * FROM reservation_passengers) rp
JOIN (SELECT DISTINCT * FROM reservations) r ON rp.booking_reference = r.booking_reference
WHERE rp.seat_number IS NOT NULL AND r.flight_number IS NOT NULL AND r.departure_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
