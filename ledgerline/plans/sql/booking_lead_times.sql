-- Lead time statistics per route for bookings naming a scheduled flight.
WITH b AS (SELECT DISTINCT * FROM reservations),
f AS (SELECT DISTINCT flight_number, departure_time, origin_airport, destination_airport FROM flightschedule),
l AS (SELECT f.origin_airport, f.destination_airport,
             (epoch_us(b.departure_time) - epoch_us(CAST(b.booking_date AS TIMESTAMP))) / 86400000000.0 AS lead_days
      FROM b JOIN f ON b.flight_number = f.flight_number AND b.departure_time = f.departure_time)
SELECT origin_airport, destination_airport, count(*) AS bookings, avg(lead_days) AS avg_lead_days,
       min(lead_days) AS min_lead_days, max(lead_days) AS max_lead_days
FROM l GROUP BY 1, 2
