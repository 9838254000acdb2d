-- Rule violations of the treatment-line batch, one row per line and broken rule.
WITH l AS (SELECT DISTINCT * FROM appointment_treatments)
SELECT appointment_id, treatment_name, dentist_license, 'not_null' AS rule FROM l
WHERE appointment_id IS NULL OR treatment_name IS NULL OR dentist_license IS NULL OR number_treatments IS NULL OR appointment_cost IS NULL
UNION ALL
SELECT appointment_id, treatment_name, dentist_license, 'key' FROM l
WHERE (appointment_id, treatment_name, dentist_license) IN (
  SELECT (appointment_id, treatment_name, dentist_license) FROM l
  WHERE appointment_id IS NOT NULL AND treatment_name IS NOT NULL AND dentist_license IS NOT NULL
  GROUP BY appointment_id, treatment_name, dentist_license HAVING count(*) > 1)
UNION ALL
SELECT appointment_id, treatment_name, dentist_license, 'positive_count' FROM l WHERE number_treatments <= 0
UNION ALL
SELECT appointment_id, treatment_name, dentist_license, 'cost_range' FROM l WHERE abs(appointment_cost) > 99999.99
UNION ALL
SELECT appointment_id, treatment_name, dentist_license, 'too_long' FROM l WHERE length(treatment_name) > 50 OR length(dentist_license) > 15
UNION ALL
SELECT appointment_id, treatment_name, dentist_license, 'appointment' FROM l
WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL)
UNION ALL
SELECT appointment_id, treatment_name, dentist_license, 'specialty' FROM l
WHERE dentist_license IS NOT NULL AND treatment_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dentist_specialties s WHERE s.dentist_license = l.dentist_license AND s.treatment_name = l.treatment_name)
