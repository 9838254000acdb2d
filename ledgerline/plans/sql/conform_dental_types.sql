-- Dental values over the declared length or decimal(7,2), per table and column.
SELECT * FROM (
  SELECT 'dentists' AS table_name, c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim) AS violations
  FROM dentists, LATERAL (VALUES ('first_name', first_name, 50), ('last_name', last_name, 50),
     ('dentist_license', dentist_license, 15), ('phone_number', phone_number, 15)) c(column_name, v, lim) GROUP BY 1, 2
  UNION ALL
  SELECT 'treatments', 'treatment_name', count(*) FILTER (WHERE length(treatment_name) > 50) FROM treatments
  UNION ALL
  SELECT 'treatments', 'treatment_cost', count(*) FILTER (WHERE abs(treatment_cost) > 99999.99) FROM treatments
  UNION ALL
  SELECT 'dentist_specialties', c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim)
  FROM dentist_specialties, LATERAL (VALUES ('dentist_license', dentist_license, 15), ('treatment_name', treatment_name, 50)) c(column_name, v, lim) GROUP BY 1, 2
  UNION ALL
  SELECT 'appointments', c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim)
  FROM appointments, LATERAL (VALUES ('patient_phone', patient_phone, 15), ('dentist_license', dentist_license, 15),
     ('treatment_name', treatment_name, 50)) c(column_name, v, lim) GROUP BY 1, 2
  UNION ALL
  SELECT 'appointment_treatments', c.column_name, count(*) FILTER (WHERE length(c.v) > c.lim)
  FROM appointment_treatments, LATERAL (VALUES ('treatment_name', treatment_name, 50), ('dentist_license', dentist_license, 15)) c(column_name, v, lim) GROUP BY 1, 2
  UNION ALL
  SELECT 'appointment_treatments', 'appointment_cost', count(*) FILTER (WHERE abs(appointment_cost) > 99999.99) FROM appointment_treatments
) WHERE violations > 0
