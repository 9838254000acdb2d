-- Tickets whose seat label is not on the aircraft of a matching flight row.
WITH sm AS (SELECT * FROM {{seat_map}})
SELECT rp.booking_reference, rp.passport_number, rp.passport_country, rp.seat_number,
       f.flight_number, f.departure_time, f.aircraft_registration
FROM (SELECT DISTINCT * FROM reservation_passengers) rp
JOIN (SELECT DISTINCT * FROM reservations) r ON rp.booking_reference = r.booking_reference
JOIN (SELECT DISTINCT * FROM flightschedule) f ON f.flight_number = r.flight_number AND f.departure_time = r.departure_time
WHERE rp.seat_number IS NOT NULL
  AND EXISTS (SELECT 1 FROM aircrafts a WHERE a.registration_number = f.aircraft_registration)
  AND NOT EXISTS (SELECT 1 FROM sm WHERE sm.aircraft_registration = f.aircraft_registration AND sm.seat_number = rp.seat_number)
