-- Ground time between consecutive flights of each aircraft; turns under 45 minutes are short.
WITH f AS (
  SELECT aircraft_registration, flight_number, departure_time, max(arrival_time) AS arrival_time
  FROM flightschedule WHERE departure_time < arrival_time GROUP BY ALL),
n AS (
  SELECT *, lead(flight_number) OVER w AS next_flight_number, lead(departure_time) OVER w AS next_departure_time
  FROM f WINDOW w AS (PARTITION BY aircraft_registration ORDER BY departure_time, flight_number))
SELECT *, (epoch_us(next_departure_time) - epoch_us(arrival_time)) / 60e6 AS ground_minutes,
  (epoch_us(next_departure_time) - epoch_us(arrival_time)) / 60e6 < 45 AS is_short
FROM n WHERE next_departure_time IS NOT NULL
