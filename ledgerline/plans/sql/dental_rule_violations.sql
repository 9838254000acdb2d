-- Lines with a count below one and appointments whose period is inverted.
SELECT 'appointment_treatments' AS table_name, 'positive_count' AS rule,
       coalesce(CAST(appointment_id AS VARCHAR), '') || '|' || coalesce(treatment_name, '') || '|' || coalesce(dentist_license, '') AS row_text,
       CAST(number_treatments AS VARCHAR) AS detail
FROM (SELECT DISTINCT * FROM appointment_treatments) WHERE NOT coalesce(number_treatments > 0, true)
UNION ALL
SELECT 'appointments', 'period_order',
       coalesce(CAST(appointment_id AS VARCHAR), '') || '|' || coalesce(dentist_license, '') || '|' || coalesce(patient_phone, ''),
       coalesce(strftime(appointment_period.lo, '%Y-%m-%d %H:%M:%S'), '') || '/' || coalesce(strftime(appointment_period.hi, '%Y-%m-%d %H:%M:%S'), '')
FROM (SELECT DISTINCT * FROM appointments) WHERE NOT coalesce(appointment_period.lo <= appointment_period.hi, true)
