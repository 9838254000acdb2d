SELECT DISTINCT appointment_id, patient_phone, dentist_license, treatment_name,
       appointment_period.lo AS lo, appointment_period.hi AS hi, reminder_sent, checked_in
FROM appointments
