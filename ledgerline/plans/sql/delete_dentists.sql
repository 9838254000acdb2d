-- Deleting dentist DDS000000003: cascaded specialties and lines, and blocking appointments.
WITH doomed AS (SELECT 'DDS000000003' AS dentist_license),
d AS (SELECT DISTINCT * FROM dentists WHERE dentist_license IN (SELECT dentist_license FROM doomed)),
s AS (SELECT DISTINCT * FROM dentist_specialties WHERE dentist_license IN (SELECT dentist_license FROM doomed)),
l AS (SELECT DISTINCT * FROM appointment_treatments t
      WHERE EXISTS (SELECT 1 FROM s WHERE s.dentist_license = t.dentist_license AND s.treatment_name = t.treatment_name)),
b AS (SELECT DISTINCT * FROM appointments WHERE dentist_license IN (SELECT dentist_license FROM doomed))
SELECT * FROM (
  SELECT 'cascade' AS effect, 'dentists' AS table_name, dentist_license AS row_text FROM d
  UNION ALL SELECT 'cascade', 'dentist_specialties', dentist_license || '|' || treatment_name FROM s
  UNION ALL SELECT 'cascade', 'appointment_treatments', coalesce(CAST(appointment_id AS VARCHAR), '') || '|' || treatment_name || '|' || dentist_license FROM l
  UNION ALL SELECT 'blocker', 'appointments', coalesce(CAST(appointment_id AS VARCHAR), '') FROM b)
