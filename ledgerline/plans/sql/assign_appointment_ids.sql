-- Supplied ids kept; missing ids numbered above the highest id in a fixed order.
WITH a AS ({{appointments}}),
m AS (SELECT coalesce(max(appointment_id), 0) AS top FROM a)
SELECT appointment_id, patient_phone, dentist_license, treatment_name, lo, hi, reminder_sent, checked_in
FROM a WHERE appointment_id IS NOT NULL
UNION ALL
SELECT (SELECT top FROM m) + row_number() OVER (ORDER BY lo ASC NULLS FIRST, hi ASC NULLS LAST,
         dentist_license COLLATE "C" NULLS FIRST, patient_phone COLLATE "C" NULLS FIRST, treatment_name COLLATE "C" NULLS FIRST,
         reminder_sent NULLS FIRST, checked_in NULLS FIRST),
       patient_phone, dentist_license, treatment_name, lo, hi, reminder_sent, checked_in
FROM a WHERE appointment_id IS NULL
