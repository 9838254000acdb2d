-- Booked minutes and merged busy minutes per dentist and day of lo.
WITH a AS (SELECT *, CAST(lo AS DATE) AS day FROM {{appointments}} WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo < hi),
s AS (SELECT *, max(hi) OVER (PARTITION BY dentist_license, day ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM a),
i AS (SELECT *, sum(CASE WHEN prev IS NULL OR lo >= prev THEN 1 ELSE 0 END) OVER (PARTITION BY dentist_license, day ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl FROM s),
g AS (SELECT dentist_license, day, isl, count(*) AS n, sum(epoch_us(hi) - epoch_us(lo)) AS booked, max(epoch_us(hi)) - min(epoch_us(lo)) AS busy FROM i GROUP BY 1, 2, 3)
SELECT dentist_license, day, CAST(sum(n) AS BIGINT) AS appointments, sum(booked) / 60000000.0 AS booked_minutes,
       sum(busy) / 60000000.0 AS busy_minutes
FROM g GROUP BY 1, 2
