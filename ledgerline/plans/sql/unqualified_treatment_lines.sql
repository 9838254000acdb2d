-- Lines whose dentist and treatment pair is not a specialty.
SELECT appointment_id, treatment_name, dentist_license, number_treatments, appointment_cost
FROM (SELECT DISTINCT * FROM appointment_treatments) l
WHERE dentist_license IS NOT NULL AND treatment_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dentist_specialties s WHERE s.dentist_license = l.dentist_license AND s.treatment_name = l.treatment_name)
