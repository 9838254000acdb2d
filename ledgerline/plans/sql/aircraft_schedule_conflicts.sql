-- Pairs of flights on one aircraft whose block times overlap.
WITH f AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM flightschedule) WHERE departure_time < arrival_time)
SELECT a.aircraft_registration,
       CASE WHEN (a.departure_time, a.flight_number, a.arrival_time) <= (b.departure_time, b.flight_number, b.arrival_time) THEN a.flight_number ELSE b.flight_number END AS first_flight,
       CASE WHEN (a.departure_time, a.flight_number, a.arrival_time) <= (b.departure_time, b.flight_number, b.arrival_time) THEN a.departure_time ELSE b.departure_time END AS first_departure,
       CASE WHEN (a.departure_time, a.flight_number, a.arrival_time) <= (b.departure_time, b.flight_number, b.arrival_time) THEN b.flight_number ELSE a.flight_number END AS second_flight,
       CASE WHEN (a.departure_time, a.flight_number, a.arrival_time) <= (b.departure_time, b.flight_number, b.arrival_time) THEN b.departure_time ELSE a.departure_time END AS second_departure,
       (epoch_us(least(a.arrival_time, b.arrival_time)) - epoch_us(greatest(a.departure_time, b.departure_time))) / 60000000.0 AS overlap_minutes
FROM f a JOIN f b ON a.aircraft_registration = b.aircraft_registration AND a.rid < b.rid
  AND a.departure_time < b.arrival_time AND b.departure_time < a.arrival_time
