-- Seats offered and filled per UTC month and class over flights whose aircraft has seats.
WITH sm AS (SELECT * FROM {{seat_map}}),
cap AS (SELECT aircraft_registration, count(*) AS total FROM sm GROUP BY 1),
fl AS (SELECT DISTINCT f.flight_number, f.departure_time, f.aircraft_registration
       FROM (SELECT DISTINCT * FROM flightschedule) f JOIN cap USING (aircraft_registration)),
held AS (SELECT DISTINCT r.flight_number, r.departure_time, rp.seat_number
         FROM (SELECT DISTINCT * FROM reservation_passengers) rp
         JOIN (SELECT DISTINCT * FROM reservations) r ON rp.booking_reference = r.booking_reference
         WHERE rp.seat_number IS NOT NULL),
filled AS (SELECT fl.flight_number, fl.departure_time, fl.aircraft_registration, sm.service_class, count(*) AS n
           FROM held JOIN fl USING (flight_number, departure_time)
           JOIN sm ON sm.aircraft_registration = fl.aircraft_registration AND sm.seat_number = held.seat_number
           GROUP BY 1, 2, 3, 4),
offered AS (SELECT aircraft_registration, service_class, count(*) AS n FROM sm GROUP BY 1, 2),
pc AS (SELECT fl.*, c.service_class FROM fl, (VALUES ('First'), ('Business')) c(service_class))
SELECT strftime(timezone('UTC', pc.departure_time), '%Y-%m') AS month, pc.service_class,
       count(*) AS flights, CAST(sum(coalesce(o.n, 0)) AS BIGINT) AS seats_offered,
       CAST(sum(coalesce(f.n, 0)) AS BIGINT) AS seats_filled,
       CASE WHEN sum(coalesce(o.n, 0)) > 0 THEN sum(coalesce(f.n, 0)) / sum(coalesce(o.n, 0)) END AS occupancy
FROM pc LEFT JOIN offered o ON o.aircraft_registration = pc.aircraft_registration AND o.service_class = pc.service_class
LEFT JOIN filled f ON f.flight_number = pc.flight_number AND f.departure_time = pc.departure_time
  AND f.aircraft_registration = pc.aircraft_registration AND f.service_class = pc.service_class
GROUP BY 1, 2
