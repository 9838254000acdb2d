-- Rows without an id are requests; each is compared with every stored appointment and every other request.
WITH a AS ({{appointments}}),
m AS (SELECT coalesce(max(appointment_id), 0) AS top FROM a),
r AS (SELECT (SELECT top FROM m) + row_number() OVER (ORDER BY lo ASC NULLS FIRST, hi ASC NULLS LAST,
         dentist_license COLLATE "C" NULLS FIRST, patient_phone COLLATE "C" NULLS FIRST, treatment_name COLLATE "C" NULLS FIRST,
         reminder_sent NULLS FIRST, checked_in NULLS FIRST) AS appointment_id,
       patient_phone, dentist_license, treatment_name, lo, hi,
       coalesce(reminder_sent, false) AS reminder_sent, coalesce(checked_in, false) AS checked_in
      FROM a WHERE appointment_id IS NULL),
held AS (SELECT *, row_number() OVER () AS k FROM (
           SELECT NULL AS request, dentist_license, patient_phone, lo, hi FROM a WHERE appointment_id IS NOT NULL
           UNION ALL SELECT appointment_id, dentist_license, patient_phone, lo, hi FROM r)
         WHERE lo IS NULL OR hi IS NULL OR lo < hi),
late AS (SELECT r.appointment_id, r.dentist_license = h.dentist_license AS dentist, r.patient_phone = h.patient_phone AS patient
         FROM r JOIN held h ON h.dentist_license = r.dentist_license
          AND h.request IS DISTINCT FROM r.appointment_id AND (r.lo IS NULL OR r.hi IS NULL OR r.lo < r.hi)
          AND (r.lo IS NULL OR h.hi IS NULL OR r.lo < h.hi) AND (h.lo IS NULL OR r.hi IS NULL OR h.lo < r.hi)
         UNION ALL
         SELECT r.appointment_id, r.dentist_license = h.dentist_license, r.patient_phone = h.patient_phone
         FROM r JOIN held h ON h.patient_phone = r.patient_phone
          AND h.request IS DISTINCT FROM r.appointment_id AND (r.lo IS NULL OR r.hi IS NULL OR r.lo < r.hi)
          AND (r.lo IS NULL OR h.hi IS NULL OR r.lo < h.hi) AND (h.lo IS NULL OR r.hi IS NULL OR h.lo < r.hi)),
hits AS (SELECT appointment_id, bool_or(dentist) AS dentist, bool_or(patient) AS patient FROM late GROUP BY 1)
SELECT appointment_id, patient_phone, dentist_license, treatment_name, lo, hi, reminder_sent, checked_in,
       list_sort(list_filter([
         CASE WHEN patient_phone IS NULL OR patient_phone NOT IN (SELECT phone_number FROM patients WHERE phone_number IS NOT NULL) THEN 'no_patient' END,
         CASE WHEN dentist_license IS NULL OR dentist_license NOT IN (SELECT d.dentist_license FROM dentists d WHERE d.dentist_license IS NOT NULL) THEN 'no_dentist' END,
         CASE WHEN treatment_name IS NULL OR treatment_name NOT IN (SELECT t.treatment_name FROM treatments t WHERE t.treatment_name IS NOT NULL) THEN 'no_treatment' END,
         CASE WHEN length(patient_phone) > 15 OR length(dentist_license) > 15 OR length(treatment_name) > 50 THEN 'too_long' END,
         CASE WHEN lo > hi THEN 'bad_period' END,
         CASE WHEN dentist THEN 'dentist_overlap' END,
         CASE WHEN patient THEN 'patient_overlap' END], lambda x: x IS NOT NULL)) AS broken
FROM r LEFT JOIN hits USING (appointment_id)
