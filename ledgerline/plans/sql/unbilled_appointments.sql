-- Appointments with an id that no treatment line names.
SELECT appointment_id, patient_phone, dentist_license, treatment_name, lo, hi
FROM {{appointments}} a
WHERE appointment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM appointment_treatments t WHERE t.appointment_id = a.appointment_id)
