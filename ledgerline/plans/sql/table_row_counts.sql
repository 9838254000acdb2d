-- Stored and distinct rows of every table.
SELECT 'airports' AS table_name, (SELECT count(*) FROM airports) AS stored_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM airports)) AS distinct_rows
UNION ALL SELECT 'aircrafts', (SELECT count(*) FROM aircrafts), (SELECT count(*) FROM (SELECT DISTINCT * FROM aircrafts))
UNION ALL SELECT 'routes', (SELECT count(*) FROM routes), (SELECT count(*) FROM (SELECT DISTINCT * FROM routes))
UNION ALL SELECT 'flightschedule', (SELECT count(*) FROM flightschedule), (SELECT count(*) FROM (SELECT DISTINCT * FROM flightschedule))
UNION ALL SELECT 'passengers', (SELECT count(*) FROM passengers), (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers))
UNION ALL SELECT 'reservations', (SELECT count(*) FROM reservations), (SELECT count(*) FROM (SELECT DISTINCT * FROM reservations))
UNION ALL SELECT 'reservation_passengers', (SELECT count(*) FROM reservation_passengers), (SELECT count(*) FROM (SELECT DISTINCT * FROM reservation_passengers))
UNION ALL SELECT 'dentists', (SELECT count(*) FROM dentists), (SELECT count(*) FROM (SELECT DISTINCT * FROM dentists))
UNION ALL SELECT 'treatments', (SELECT count(*) FROM treatments), (SELECT count(*) FROM (SELECT DISTINCT * FROM treatments))
UNION ALL SELECT 'dentist_specialties', (SELECT count(*) FROM dentist_specialties), (SELECT count(*) FROM (SELECT DISTINCT * FROM dentist_specialties))
UNION ALL SELECT 'appointments', (SELECT count(*) FROM appointments), (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments))
UNION ALL SELECT 'appointment_treatments', (SELECT count(*) FROM appointment_treatments), (SELECT count(*) FROM (SELECT DISTINCT * FROM appointment_treatments))
