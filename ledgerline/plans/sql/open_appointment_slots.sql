-- A gap starts at opening time or where an appointment ends, if no other covers that instant, and ends at the next start.
WITH dur AS (SELECT treatment_duration_min AS n FROM treatments WHERE treatment_name = 'Check-up Exam'),
d AS (SELECT DISTINCT dentist_license FROM dentist_specialties WHERE treatment_name = 'Check-up Exam'),
s AS (SELECT dentist_license, CAST(day AS TIMESTAMP) + INTERVAL 8 HOUR AS opens, CAST(day AS TIMESTAMP) + INTERVAL 18 HOUR AS closes
      FROM d, (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS day)),
b AS (SELECT s.*, greatest(coalesce(a.lo, opens), opens) AS lo, least(coalesce(a.hi, closes), closes) AS hi
      FROM s JOIN ({{appointments}}) a USING (dentist_license)
      WHERE (a.lo IS NULL OR a.lo < closes) AND (a.hi IS NULL OR a.hi > opens) AND (a.lo IS NULL OR a.hi IS NULL OR a.lo < a.hi)),
f AS (SELECT DISTINCT dentist_license, opens, closes, hi AS free_from FROM b UNION SELECT dentist_license, opens, closes, opens FROM s),
g AS (SELECT f.dentist_license, free_from, f.closes,
             (SELECT min(b.lo) FROM b WHERE b.dentist_license = f.dentist_license AND b.opens = f.opens AND b.lo >= free_from) AS next_start
      FROM f WHERE free_from < closes AND NOT EXISTS (
        SELECT 1 FROM b WHERE b.dentist_license = f.dentist_license AND b.opens = f.opens AND b.lo <= free_from AND b.hi > free_from))
SELECT dentist_license, free_from, coalesce(next_start, closes) AS free_to,
       date_diff('microsecond', free_from, coalesce(next_start, closes)) / 60000000.0 AS free_minutes
FROM g, dur WHERE date_diff('microsecond', free_from, coalesce(next_start, closes)) >= n * 60000000
