-- Every colliding pair of appointments of one dentist, once.
WITH a AS (SELECT *, row_number() OVER () AS rid FROM {{appointments}}
           WHERE appointment_id IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL AND lo < hi)
SELECT x.dentist_license, least(x.appointment_id, y.appointment_id) AS first_id,
       greatest(x.appointment_id, y.appointment_id) AS second_id,
       greatest(x.lo, y.lo) AS overlap_lo, least(x.hi, y.hi) AS overlap_hi
FROM a x JOIN a y ON x.dentist_license = y.dentist_license AND x.rid < y.rid AND x.lo < y.hi AND y.lo < x.hi
