-- Rows changed per table, column and old code for CSX to CSY and JZD to JZE.
WITH m AS (SELECT * FROM (VALUES ('CSX', 'CSY'), ('JZD', 'JZE')) v(old_code, new_code)),
ap AS (SELECT DISTINCT * FROM airports), fs AS (SELECT DISTINCT * FROM flightschedule)
SELECT 'airports' AS table_name, 'airport_code' AS column_name, m.old_code AS old_value, m.new_code AS new_value, count(*) AS rows
FROM ap JOIN m ON ap.airport_code = m.old_code GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'flightschedule', 'origin_airport', m.old_code, m.new_code, count(*) FROM fs JOIN m ON fs.origin_airport = m.old_code GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'flightschedule', 'destination_airport', m.old_code, m.new_code, count(*) FROM fs JOIN m ON fs.destination_airport = m.old_code GROUP BY 1, 2, 3, 4
