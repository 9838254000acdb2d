-- Dental reference values with no parent, with the number of distinct rows holding each.
SELECT 'appointments' AS table_name, 'dentist' AS reference, dentist_license AS value, count(*) AS rows
FROM (SELECT DISTINCT * FROM appointments) WHERE dentist_license IS NOT NULL AND dentist_license NOT IN (SELECT dentist_license FROM dentists WHERE dentist_license IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'appointments', 'treatment', treatment_name, count(*)
FROM (SELECT DISTINCT * FROM appointments) WHERE treatment_name IS NOT NULL AND treatment_name NOT IN (SELECT treatment_name FROM treatments WHERE treatment_name IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'dentist_specialties', 'dentist', dentist_license, count(*)
FROM (SELECT DISTINCT * FROM dentist_specialties) WHERE dentist_license IS NOT NULL AND dentist_license NOT IN (SELECT dentist_license FROM dentists WHERE dentist_license IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'dentist_specialties', 'treatment', treatment_name, count(*)
FROM (SELECT DISTINCT * FROM dentist_specialties) WHERE treatment_name IS NOT NULL AND treatment_name NOT IN (SELECT treatment_name FROM treatments WHERE treatment_name IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'appointment_treatments', 'appointment', CAST(appointment_id AS VARCHAR), count(*)
FROM (SELECT DISTINCT * FROM appointment_treatments) WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL) GROUP BY 3
