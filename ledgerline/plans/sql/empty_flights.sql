-- Distinct flight rows that no ticket's booking names.
SELECT flight_number, departure_time, aircraft_registration, origin_airport, destination_airport
FROM (SELECT DISTINCT * FROM flightschedule) f
WHERE NOT EXISTS (
  SELECT 1 FROM reservation_passengers rp JOIN reservations r ON rp.booking_reference = r.booking_reference
  WHERE r.flight_number = f.flight_number AND r.departure_time = f.departure_time)
