-- Brute-force pairwise overlap count per dentist; NULL bounds unbounded, empty periods ignored.
WITH a AS (SELECT *, row_number() OVER () AS rid FROM {{appointments}} WHERE NOT coalesce(lo > hi, false)
           AND NOT coalesce(lo = hi, false)),
p AS (SELECT x.rid, count(*) AS "overlaps" FROM a x JOIN a y
      ON x.dentist_license = y.dentist_license AND x.rid <> y.rid
     AND (x.lo IS NULL OR y.hi IS NULL OR x.lo < y.hi) AND (y.lo IS NULL OR x.hi IS NULL OR y.lo < x.hi)
      GROUP BY x.rid)
SELECT appointment_id, dentist_license, patient_phone, lo, hi, "overlaps" FROM a JOIN p USING (rid)
