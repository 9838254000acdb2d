-- Departures per origin airport and local calendar day; unknown zones give a NULL day.
WITH deps AS (SELECT DISTINCT flight_number, departure_time, origin_airport FROM flightschedule),
ap AS (SELECT DISTINCT a.airport_code, z.name AS zone
       FROM airports a LEFT JOIN pg_timezone_names() z ON z.name = a.airport_timezone),
d AS (SELECT DISTINCT deps.flight_number, deps.departure_time, deps.origin_airport,
             CAST(timezone(ap.zone, deps.departure_time) AS DATE) AS local_date
      FROM deps LEFT JOIN ap ON ap.airport_code = deps.origin_airport)
SELECT origin_airport AS airport_code, local_date, count(*) AS departures FROM d GROUP BY 1, 2
