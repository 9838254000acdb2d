-- Repeated key values and rows with a NULL key part, in every table.
SELECT 'airports' AS table_name, CAST(airport_code AS VARCHAR) AS key_text, count(*) AS rows FROM airports WHERE airport_code IS NOT NULL GROUP BY airport_code HAVING count(*) > 1
UNION ALL
SELECT 'airports', NULL, count(*) FROM airports WHERE airport_code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'aircrafts' AS table_name, CAST(registration_number AS VARCHAR) AS key_text, count(*) AS rows FROM aircrafts WHERE registration_number IS NOT NULL GROUP BY registration_number HAVING count(*) > 1
UNION ALL
SELECT 'aircrafts', NULL, count(*) FROM aircrafts WHERE registration_number IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'routes' AS table_name, CAST(flight_number AS VARCHAR) AS key_text, count(*) AS rows FROM routes WHERE flight_number IS NOT NULL GROUP BY flight_number HAVING count(*) > 1
UNION ALL
SELECT 'routes', NULL, count(*) FROM routes WHERE flight_number IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'flightschedule' AS table_name, CAST(flight_number AS VARCHAR) || '|' || CASE WHEN epoch_us(departure_time) % 1000000 = 0 THEN strftime(timezone('UTC', departure_time), '%Y-%m-%d %H:%M:%S') ELSE strftime(timezone('UTC', departure_time), '%Y-%m-%d %H:%M:%S.%f') END AS key_text, count(*) AS rows FROM flightschedule WHERE flight_number IS NOT NULL AND departure_time IS NOT NULL GROUP BY flight_number, departure_time HAVING count(*) > 1
UNION ALL
SELECT 'flightschedule', NULL, count(*) FROM flightschedule WHERE flight_number IS NULL OR departure_time IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'passengers' AS table_name, CAST(passport_number AS VARCHAR) || '|' || CAST(passport_country AS VARCHAR) AS key_text, count(*) AS rows FROM passengers WHERE passport_number IS NOT NULL AND passport_country IS NOT NULL GROUP BY passport_number, passport_country HAVING count(*) > 1
UNION ALL
SELECT 'passengers', NULL, count(*) FROM passengers WHERE passport_number IS NULL OR passport_country IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'reservations' AS table_name, CAST(booking_reference AS VARCHAR) AS key_text, count(*) AS rows FROM reservations WHERE booking_reference IS NOT NULL GROUP BY booking_reference HAVING count(*) > 1
UNION ALL
SELECT 'reservations', NULL, count(*) FROM reservations WHERE booking_reference IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'reservation_passengers' AS table_name, CAST(booking_reference AS VARCHAR) || '|' || CAST(passport_number AS VARCHAR) || '|' || CAST(passport_country AS VARCHAR) AS key_text, count(*) AS rows FROM reservation_passengers WHERE booking_reference IS NOT NULL AND passport_number IS NOT NULL AND passport_country IS NOT NULL GROUP BY booking_reference, passport_number, passport_country HAVING count(*) > 1
UNION ALL
SELECT 'reservation_passengers', NULL, count(*) FROM reservation_passengers WHERE booking_reference IS NULL OR passport_number IS NULL OR passport_country IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dentists' AS table_name, CAST(dentist_license AS VARCHAR) AS key_text, count(*) AS rows FROM dentists WHERE dentist_license IS NOT NULL GROUP BY dentist_license HAVING count(*) > 1
UNION ALL
SELECT 'dentists', NULL, count(*) FROM dentists WHERE dentist_license IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'treatments' AS table_name, CAST(treatment_name AS VARCHAR) AS key_text, count(*) AS rows FROM treatments WHERE treatment_name IS NOT NULL GROUP BY treatment_name HAVING count(*) > 1
UNION ALL
SELECT 'treatments', NULL, count(*) FROM treatments WHERE treatment_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dentist_specialties' AS table_name, CAST(dentist_license AS VARCHAR) || '|' || CAST(treatment_name AS VARCHAR) AS key_text, count(*) AS rows FROM dentist_specialties WHERE dentist_license IS NOT NULL AND treatment_name IS NOT NULL GROUP BY dentist_license, treatment_name HAVING count(*) > 1
UNION ALL
SELECT 'dentist_specialties', NULL, count(*) FROM dentist_specialties WHERE dentist_license IS NULL OR treatment_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS key_text, count(*) AS rows FROM appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1
UNION ALL
SELECT 'appointments', NULL, count(*) FROM appointments WHERE appointment_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'appointment_treatments' AS table_name, CAST(appointment_id AS VARCHAR) || '|' || CAST(treatment_name AS VARCHAR) || '|' || CAST(dentist_license AS VARCHAR) AS key_text, count(*) AS rows FROM appointment_treatments WHERE appointment_id IS NOT NULL AND treatment_name IS NOT NULL AND dentist_license IS NOT NULL GROUP BY appointment_id, treatment_name, dentist_license HAVING count(*) > 1
UNION ALL
SELECT 'appointment_treatments', NULL, count(*) FROM appointment_treatments WHERE appointment_id IS NULL OR treatment_name IS NULL OR dentist_license IS NULL HAVING count(*) > 0
