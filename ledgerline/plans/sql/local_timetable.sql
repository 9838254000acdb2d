-- Flights with local departure and arrival times; unknown zones give NULL.
WITH ap AS (SELECT DISTINCT a.airport_code, a.city, z.name AS zone
            FROM (SELECT DISTINCT * FROM airports) a LEFT JOIN pg_timezone_names() z ON z.name = a.airport_timezone)
SELECT f.flight_number, f.departure_time, o.airport_code AS origin_code, o.city AS origin_city,
       d.airport_code AS destination_code, d.city AS destination_city,
       timezone(o.zone, f.departure_time) AS local_departure_time,
       timezone(d.zone, f.arrival_time) AS local_arrival_time,
       (epoch_us(f.arrival_time) - epoch_us(f.departure_time)) / 1e6 / 3600.0 AS flight_duration_hours
FROM (SELECT DISTINCT * FROM flightschedule) f
JOIN (SELECT DISTINCT * FROM airports) oa ON f.origin_airport = oa.airport_code
JOIN ap o ON o.airport_code = oa.airport_code AND o.city = oa.city
  AND o.zone IS NOT DISTINCT FROM (SELECT name FROM pg_timezone_names() WHERE name = oa.airport_timezone)
JOIN (SELECT DISTINCT * FROM airports) da ON f.destination_airport = da.airport_code
JOIN ap d ON d.airport_code = da.airport_code AND d.city = da.city
  AND d.zone IS NOT DISTINCT FROM (SELECT name FROM pg_timezone_names() WHERE name = da.airport_timezone)
ORDER BY f.departure_time
