-- Rows changed by re-registering ZQ-000001 as ZQ-900001.
WITH sm AS (SELECT * FROM {{seat_map}})
SELECT 'aircrafts' AS table_name, 'registration_number' AS column_name, 'ZQ-000001' AS old_value, 'ZQ-900001' AS new_value, count(*) AS rows
FROM (SELECT DISTINCT * FROM aircrafts) WHERE registration_number = 'ZQ-000001' HAVING count(*) > 0
UNION ALL
SELECT 'flightschedule', 'aircraft_registration', 'ZQ-000001', 'ZQ-900001', count(*)
FROM (SELECT DISTINCT * FROM flightschedule) WHERE aircraft_registration = 'ZQ-000001' HAVING count(*) > 0
UNION ALL
SELECT 'seat_configurations', 'aircraft_registration', 'ZQ-000001', 'ZQ-900001', count(*)
FROM sm WHERE aircraft_registration = 'ZQ-000001' HAVING count(*) > 0
