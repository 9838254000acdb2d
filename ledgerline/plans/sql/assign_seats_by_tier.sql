-- Booking n gets passenger n; First for n <= 20% of passengers, seats by text-ordered position.
WITH b AS (SELECT booking_reference, flight_number, departure_time,
                  row_number() OVER (ORDER BY booking_reference COLLATE "C", flight_number COLLATE "C", departure_time) AS n
           FROM (SELECT DISTINCT booking_reference, flight_number, departure_time FROM reservations)),
p AS (SELECT passport_number, passport_country,
             row_number() OVER (ORDER BY passport_number COLLATE "C", passport_country COLLATE "C") AS m
      FROM (SELECT DISTINCT passport_number, passport_country FROM passengers)),
tot AS (SELECT count(*) AS P FROM p),
ac AS (SELECT flight_number, departure_time, min(aircraft_registration) AS aircraft_registration FROM flightschedule GROUP BY 1, 2),
sp AS (SELECT aircraft_registration, seat_number, service_class,
              row_number() OVER (PARTITION BY aircraft_registration, service_class ORDER BY seat_number COLLATE "C") AS pos
       FROM {{seat_map}}),
x AS (SELECT b.booking_reference, p.passport_number, p.passport_country, ac.aircraft_registration, b.n,
             CASE WHEN b.n <= 0.2 * (SELECT P FROM tot) THEN 'First' ELSE 'Business' END AS service_class
      FROM b JOIN p ON b.n = p.m LEFT JOIN ac ON ac.flight_number = b.flight_number AND ac.departure_time = b.departure_time)
SELECT x.booking_reference, x.passport_number, x.passport_country, sp.seat_number, x.service_class
FROM x LEFT JOIN sp ON sp.aircraft_registration = x.aircraft_registration AND sp.service_class = x.service_class
  AND sp.pos = CASE WHEN x.service_class = 'First' THEN x.n % 10 + 1 ELSE x.n % 40 + 1 END
