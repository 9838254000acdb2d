-- All pairs of a passenger's flights, kept where the second leaves where the first lands, 1 to 24 hours later.
WITH f AS (SELECT DISTINCT flight_number, departure_time, origin_airport, destination_airport, arrival_time
           FROM (SELECT *, max(arrival_time) OVER (PARTITION BY flight_number, departure_time) AS latest
                 FROM flightschedule WHERE departure_time < arrival_time) WHERE arrival_time = latest),
p AS (SELECT DISTINCT passport_number, passport_country, f.*
      FROM reservation_passengers JOIN reservations r USING (booking_reference)
      JOIN f ON f.flight_number = r.flight_number AND f.departure_time = r.departure_time
      WHERE NOT (passport_number = '000000000' AND passport_country = 'Unknown'))
SELECT DISTINCT a.passport_number, a.passport_country, a.flight_number AS first_flight, a.departure_time AS first_departure,
       a.destination_airport AS connecting_airport, b.flight_number AS second_flight, b.departure_time AS second_departure,
       date_diff('microsecond', a.arrival_time, b.departure_time) / 60000000.0 AS connection_minutes
FROM p a JOIN p b USING (passport_number, passport_country)
WHERE a.destination_airport = b.origin_airport
  AND b.departure_time BETWEEN a.arrival_time + INTERVAL 60 MINUTE AND a.arrival_time + INTERVAL 24 HOUR
