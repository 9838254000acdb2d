-- Every journey's next landing, one flight at a time, keeping the best arrival for each number of flights.
WITH RECURSIVE o AS (SELECT origin_airport AS code FROM (SELECT DISTINCT * FROM flightschedule)
                     GROUP BY 1 ORDER BY count(*) DESC, origin_airport COLLATE "C" LIMIT 1),
f AS (SELECT DISTINCT origin_airport, destination_airport, departure_time, arrival_time
      FROM (SELECT *, max(arrival_time) OVER (PARTITION BY flight_number, departure_time) AS latest
            FROM flightschedule WHERE departure_time < arrival_time) WHERE arrival_time = latest),
j AS (SELECT code AS airport, TIMESTAMPTZ '2025-03-01 00:00:00+00' AS ready, 0 AS flights FROM o
      UNION ALL
      SELECT destination_airport, min(arrival_time) + INTERVAL 60 MINUTE, flights + 1
      FROM j JOIN f ON origin_airport = airport AND departure_time >= ready WHERE flights < 12
      GROUP BY destination_airport, flights)
SELECT airport AS airport_code, best - INTERVAL 60 MINUTE AS arrival_time, min(flights) AS flights
FROM (SELECT *, min(ready) OVER (PARTITION BY airport) AS best FROM j WHERE flights > 0)
WHERE ready = best AND airport <> (SELECT code FROM o) GROUP BY 1, 2
