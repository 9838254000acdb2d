-- Seats filled and remaining per flight and route, each physical seat once.
WITH sm AS (SELECT * FROM {{seat_map}}),
fl AS (SELECT DISTINCT f.flight_number, f.departure_time, f.origin_airport || ' to ' || f.destination_airport AS route, f.aircraft_registration
       FROM flightschedule f WHERE EXISTS (SELECT 1 FROM sm WHERE sm.aircraft_registration = f.aircraft_registration)),
cap AS (SELECT fl.flight_number, fl.departure_time, fl.route, count(DISTINCT sm.seat_number) AS c
        FROM fl JOIN sm USING (aircraft_registration) GROUP BY 1, 2, 3),
held AS (SELECT DISTINCT r.flight_number, r.departure_time, rp.seat_number
         FROM reservation_passengers rp JOIN reservations r ON rp.booking_reference = r.booking_reference
         WHERE rp.seat_number IS NOT NULL),
filled AS (SELECT fl.flight_number, fl.departure_time, fl.route, count(DISTINCT held.seat_number) AS n
           FROM held JOIN fl USING (flight_number, departure_time)
           JOIN sm ON sm.aircraft_registration = fl.aircraft_registration AND sm.seat_number = held.seat_number
           GROUP BY 1, 2, 3)
SELECT cap.flight_number, cap.departure_time, cap.route, coalesce(filled.n, 0) AS seats_filled,
       cap.c - coalesce(filled.n, 0) AS seats_remaining
FROM cap LEFT JOIN filled USING (flight_number, departure_time, route)
