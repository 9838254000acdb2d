-- Outbound and return flights expanded from distinct route rows.
WITH r AS (SELECT DISTINCT * FROM routes WHERE step_days IS NOT NULL AND step_days >= 1),
n AS (SELECT *, CASE WHEN schedule_end >= first_departure
                     THEN (epoch_us(schedule_end) - epoch_us(first_departure)) // (CAST(step_days AS BIGINT) * 86400000000) + 1
                     ELSE 0 END AS by_end FROM r),
k AS (SELECT *, unnest(range(0, CAST(CASE WHEN max_flights IS NULL THEN by_end ELSE least(by_end, greatest(max_flights, 0)) END AS BIGINT))) AS k FROM n),
d AS (SELECT *, make_timestamptz(epoch_us(first_departure) + k * step_days * 86400000000) AS dep FROM k)
SELECT flight_number, aircraft_registration, origin_airport, destination_airport, dep AS departure_time,
       make_timestamptz(epoch_us(dep) + CAST(duration_minutes AS BIGINT) * 60000000) AS arrival_time, first_class_fare, business_class_fare
FROM d
UNION ALL
SELECT return_flight_number, aircraft_registration, destination_airport, origin_airport,
       make_timestamptz(epoch_us(dep) + CAST(return_offset_minutes AS BIGINT) * 60000000),
       make_timestamptz(epoch_us(dep) + (CAST(return_offset_minutes AS BIGINT) + return_duration_minutes) * 60000000),
       first_class_fare, business_class_fare
FROM d WHERE return_flight_number IS NOT NULL
