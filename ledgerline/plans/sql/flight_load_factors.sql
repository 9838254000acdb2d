-- Capacity, seated tickets and load factor per flight whose aircraft has seats.
WITH cap AS (SELECT aircraft_registration, count(*) AS total_seats FROM {{seat_map}} GROUP BY 1),
fl AS (SELECT DISTINCT flight_number, departure_time, aircraft_registration FROM flightschedule),
bk AS (SELECT r.flight_number, r.departure_time, count(*) AS n
       FROM (SELECT DISTINCT * FROM reservation_passengers) rp
       JOIN (SELECT DISTINCT * FROM reservations) r ON rp.booking_reference = r.booking_reference
       WHERE rp.seat_number IS NOT NULL GROUP BY 1, 2)
SELECT fl.flight_number, fl.departure_time, fl.aircraft_registration, cap.total_seats,
       coalesce(bk.n, 0) AS booked_seats, coalesce(bk.n, 0) / cap.total_seats AS load_factor,
       coalesce(bk.n, 0) < cap.total_seats AS is_open
FROM fl JOIN cap USING (aircraft_registration) LEFT JOIN bk USING (flight_number, departure_time)
