-- Seat position within aircraft and class by label text.
SELECT aircraft_registration, seat_number, service_class,
       row_number() OVER (PARTITION BY aircraft_registration, service_class ORDER BY seat_number COLLATE "C") AS seat_position
FROM {{seat_map}}
