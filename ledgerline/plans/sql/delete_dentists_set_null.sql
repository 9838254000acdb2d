-- Specialties after deleting DDS000000003 under the set-null rule.
SELECT DISTINCT CASE WHEN dentist_license = 'DDS000000003' THEN NULL ELSE dentist_license END AS dentist_license, treatment_name
FROM dentist_specialties
