SELECT patient_phone, CAST(lo AS DATE) AS day, coalesce(appointment_cost, 0) AS charged, 0 AS paid
FROM (SELECT DISTINCT * FROM appointment_treatments)
JOIN (SELECT appointment_id, any_value(patient_phone) AS patient_phone, any_value(appointment_period.lo) AS lo FROM appointments
      GROUP BY 1 HAVING count(DISTINCT patient_phone) = 1 AND count(DISTINCT appointment_period.lo) = 1
             AND count(*) FILTER (WHERE appointment_period.lo IS NULL) = 0) USING (appointment_id)
UNION ALL
SELECT patient_phone, payment_date, 0, coalesce(payment_amount, 0) FROM (SELECT DISTINCT * FROM patient_payments)
