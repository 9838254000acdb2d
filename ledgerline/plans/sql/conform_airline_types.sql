-- Stored airline values longer than the declared length, per table and column.
SELECT * FROM (
  SELECT 'airports' AS table_name, c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim) AS violations
  FROM airports, LATERAL (VALUES ('airport_code', airport_code, 3), ('airport_name', airport_name, 100), ('city', city, 60),
     ('country', country, 60), ('continent', continent, 20), ('airport_timezone', airport_timezone, 60)) c(column_name, v, lim) GROUP BY 1, 2
  UNION ALL
  SELECT 'aircrafts', c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim)
  FROM aircrafts, LATERAL (VALUES ('registration_number', registration_number, 10), ('plane_type', plane_type, 50)) c(column_name, v, lim) GROUP BY 1, 2
  UNION ALL
  SELECT 'flightschedule', c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim)
  FROM flightschedule, LATERAL (VALUES ('flight_number', flight_number, 10), ('aircraft_registration', aircraft_registration, 10),
     ('origin_airport', origin_airport, 3), ('destination_airport', destination_airport, 3)) c(column_name, v, lim) GROUP BY 1, 2
  UNION ALL
  SELECT 'passengers', c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim)
  FROM passengers, LATERAL (VALUES ('passport_number', passport_number, 20), ('passport_country', passport_country, 80),
     ('first_name', first_name, 80), ('last_name', last_name, 80), ('email', email, 100), ('phone', phone, 30),
     ('address', address, 255), ('city', city, 80), ('state', state, 2), ('zip', zip, 10)) c(column_name, v, lim) GROUP BY 1, 2
  UNION ALL
  SELECT 'reservations', c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim)
  FROM reservations, LATERAL (VALUES ('booking_reference', booking_reference, 10), ('flight_number', flight_number, 10)) c(column_name, v, lim) GROUP BY 1, 2
  UNION ALL
  SELECT 'reservation_passengers', c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim)
  FROM reservation_passengers, LATERAL (VALUES ('booking_reference', booking_reference, 10), ('passport_number', passport_number, 20),
     ('passport_country', passport_country, 50), ('seat_number', seat_number, 4), ('service_class', service_class, 10)) c(column_name, v, lim) GROUP BY 1, 2
) WHERE violations > 0
