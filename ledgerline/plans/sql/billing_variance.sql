-- Lines billed at other than count times catalog price.
SELECT l.appointment_id, l.treatment_name, l.dentist_license, l.number_treatments, l.appointment_cost,
       CAST(l.number_treatments * t.treatment_cost AS DECIMAL(15,2)) AS expected,
       CAST(l.appointment_cost - l.number_treatments * t.treatment_cost AS DECIMAL(16,2)) AS difference
FROM (SELECT DISTINCT * FROM appointment_treatments) l JOIN (SELECT DISTINCT * FROM treatments) t USING (treatment_name)
WHERE l.appointment_cost IS NOT NULL AND t.treatment_cost IS NOT NULL
  AND l.appointment_cost <> l.number_treatments * t.treatment_cost
