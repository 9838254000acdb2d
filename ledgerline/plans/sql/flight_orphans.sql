-- Flights referring to a missing aircraft, origin or destination.
WITH fs AS (SELECT DISTINCT * FROM flightschedule)
SELECT flight_number, departure_time, arrival_time, 'aircraft' AS reference, aircraft_registration AS value FROM fs
WHERE aircraft_registration IS NOT NULL AND aircraft_registration NOT IN (SELECT registration_number FROM aircrafts WHERE registration_number IS NOT NULL)
UNION ALL
SELECT flight_number, departure_time, arrival_time, 'origin', origin_airport FROM fs
WHERE origin_airport IS NOT NULL AND origin_airport NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
UNION ALL
SELECT flight_number, departure_time, arrival_time, 'destination', destination_airport FROM fs
WHERE destination_airport IS NOT NULL AND destination_airport NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
