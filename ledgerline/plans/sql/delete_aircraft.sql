-- Retiring aircraft ZQ-000002: its row and seats cascade, its flights block.
WITH sm AS (SELECT * FROM {{seat_map}})
SELECT 'cascade' AS effect, 'aircrafts' AS table_name, registration_number AS row_text
FROM (SELECT DISTINCT * FROM aircrafts WHERE registration_number = 'ZQ-000002')
UNION ALL
SELECT 'cascade', 'seat_configurations', aircraft_registration || '|' || seat_number
FROM (SELECT DISTINCT * FROM sm WHERE aircraft_registration = 'ZQ-000002')
UNION ALL
SELECT 'blocker', 'flightschedule', flight_number || '|' || strftime(timezone('UTC', departure_time), '%Y-%m-%d %H:%M:%S')
FROM (SELECT DISTINCT * FROM flightschedule WHERE aircraft_registration = 'ZQ-000002')
