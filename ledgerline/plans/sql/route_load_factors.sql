-- Seats offered and booked per route over flights whose aircraft has seats.
WITH cap AS (SELECT aircraft_registration, count(*) AS total_seats FROM {{seat_map}} GROUP BY 1),
fl AS (SELECT DISTINCT flight_number, departure_time, aircraft_registration, origin_airport, destination_airport FROM flightschedule),
bk AS (SELECT r.flight_number, r.departure_time, count(*) AS n
       FROM (SELECT DISTINCT * FROM reservation_passengers) rp
       JOIN (SELECT DISTINCT * FROM reservations) r ON rp.booking_reference = r.booking_reference
       WHERE rp.seat_number IS NOT NULL GROUP BY 1, 2),
f AS (SELECT fl.*, cap.total_seats, coalesce(bk.n, 0) AS booked
      FROM fl JOIN cap USING (aircraft_registration) LEFT JOIN bk USING (flight_number, departure_time))
SELECT origin_airport, destination_airport, count(*) AS flights, CAST(sum(total_seats) AS BIGINT) AS seats_offered,
       CAST(sum(booked) AS BIGINT) AS seats_booked, count(*) FILTER (WHERE booked >= total_seats) AS full_flights,
       sum(booked) / sum(total_seats) AS load_factor
FROM f GROUP BY 1, 2
