-- Every orphan beside all flights of its number within 12 hours, the nearest first.
WITH b AS (SELECT DISTINCT * FROM reservations WHERE flight_number IS NOT NULL AND departure_time IS NOT NULL),
o AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM flightschedule f WHERE f.flight_number = b.flight_number AND f.departure_time = b.departure_time)),
c AS (SELECT o.booking_reference, f.flight_number AS new_flight_number, f.departure_time AS new_departure_time,
             row_number() OVER (PARTITION BY o.booking_reference ORDER BY abs(epoch_us(f.departure_time) - epoch_us(o.departure_time)),
                                f.departure_time, f.flight_number COLLATE "C") AS place
      FROM o JOIN flightschedule f ON lower(trim(f.flight_number)) = lower(trim(o.flight_number))
       AND f.departure_time BETWEEN o.departure_time - INTERVAL 12 HOUR AND o.departure_time + INTERVAL 12 HOUR)
SELECT o.booking_reference, o.flight_number, o.departure_time, new_flight_number, new_departure_time
FROM o LEFT JOIN c ON c.booking_reference = o.booking_reference AND place = 1
