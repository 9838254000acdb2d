-- Deleting two treatments: cascaded specialties and lines, and blocking appointments.
WITH doomed AS (SELECT * FROM (VALUES ('Molar Endodontics'), ('Porcelain Crown ')) v(treatment_name)),
t AS (SELECT DISTINCT * FROM treatments WHERE treatment_name IN (SELECT treatment_name FROM doomed)),
s AS (SELECT DISTINCT * FROM dentist_specialties WHERE treatment_name IN (SELECT treatment_name FROM doomed)),
l AS (SELECT DISTINCT * FROM appointment_treatments x
      WHERE EXISTS (SELECT 1 FROM s WHERE s.dentist_license = x.dentist_license AND s.treatment_name = x.treatment_name)),
b AS (SELECT DISTINCT * FROM appointments WHERE treatment_name IN (SELECT treatment_name FROM doomed))
SELECT * FROM (
  SELECT 'cascade' AS effect, 'treatments' AS table_name, treatment_name AS row_text FROM t
  UNION ALL SELECT 'cascade', 'dentist_specialties', dentist_license || '|' || treatment_name FROM s
  UNION ALL SELECT 'cascade', 'appointment_treatments', coalesce(CAST(appointment_id AS VARCHAR), '') || '|' || treatment_name || '|' || dentist_license FROM l
  UNION ALL SELECT 'blocker', 'appointments', coalesce(CAST(appointment_id AS VARCHAR), '') FROM b)
