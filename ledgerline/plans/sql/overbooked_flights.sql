-- Flights with more tickets than seats.
WITH cap AS (SELECT aircraft_registration, count(*) AS total_seats FROM {{seat_map}} GROUP BY 1),
fl AS (SELECT DISTINCT flight_number, departure_time, aircraft_registration FROM flightschedule),
tk AS (SELECT r.flight_number, r.departure_time, count(*) AS tickets
       FROM (SELECT DISTINCT * FROM reservation_passengers) rp
       JOIN (SELECT DISTINCT * FROM reservations) r ON rp.booking_reference = r.booking_reference GROUP BY 1, 2)
SELECT fl.flight_number, fl.departure_time, fl.aircraft_registration, cap.total_seats, tk.tickets,
       tk.tickets - cap.total_seats AS excess
FROM fl JOIN cap USING (aircraft_registration) JOIN tk USING (flight_number, departure_time)
WHERE tk.tickets > cap.total_seats
