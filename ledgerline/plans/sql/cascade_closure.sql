-- Rows reached from dentist DDS000000003 through cascades, with depth, and their blockers.
WITH d AS (SELECT DISTINCT * FROM dentists WHERE dentist_license = 'DDS000000003'),
s AS (SELECT DISTINCT x.* FROM dentist_specialties x WHERE x.dentist_license IN (SELECT dentist_license FROM d)),
l AS (SELECT DISTINCT x.* FROM appointment_treatments x
      WHERE EXISTS (SELECT 1 FROM s WHERE s.dentist_license = x.dentist_license AND s.treatment_name = x.treatment_name))
SELECT 'dentists' AS table_name, dentist_license AS row_text, 0 AS depth, 'cascade' AS effect FROM d
UNION ALL
SELECT 'dentist_specialties', dentist_license || '|' || treatment_name, 1, 'cascade' FROM s
UNION ALL
SELECT 'appointment_treatments', coalesce(CAST(appointment_id AS VARCHAR), '') || '|' || treatment_name || '|' || dentist_license, 2, 'cascade' FROM l
UNION ALL
SELECT 'appointments', coalesce(CAST(appointment_id AS VARCHAR), ''), CAST(NULL AS INTEGER), 'blocker' FROM (SELECT DISTINCT * FROM appointments)
WHERE dentist_license IN (SELECT dentist_license FROM d)
