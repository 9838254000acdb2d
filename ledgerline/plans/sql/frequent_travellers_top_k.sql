-- Top 100 passengers by distinct scheduled flights.
WITH fl AS (SELECT DISTINCT rp.passport_number, rp.passport_country, r.flight_number, r.departure_time
            FROM (SELECT DISTINCT * FROM reservation_passengers) rp
            JOIN (SELECT DISTINCT * FROM reservations) r ON rp.booking_reference = r.booking_reference
            WHERE EXISTS (SELECT 1 FROM flightschedule f WHERE f.flight_number = r.flight_number AND f.departure_time = r.departure_time)),
c AS (SELECT passport_number, passport_country, count(*) AS flights FROM fl GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY flights DESC, passport_number COLLATE "C", passport_country COLLATE "C") AS INTEGER) AS rank, * FROM c)
SELECT rank, passport_number, passport_country, flights FROM r WHERE rank <= 100
