-- Charges day by day from the oldest on: what exceeds all payments is unpaid.
WITH e AS (SELECT * FROM {{billing_entries}} WHERE day < DATE '2026-07-01' AND patient_phone <> '000-000-0000'),
d AS (SELECT patient_phone, day, sum(greatest(charged, 0) + greatest(-paid, 0)) AS owed FROM e GROUP BY 1, 2),
p AS (SELECT patient_phone, sum(greatest(paid, 0) + greatest(-charged, 0)) AS paid FROM e GROUP BY 1),
r AS (SELECT *, sum(owed) OVER (PARTITION BY patient_phone ORDER BY day) AS so_far FROM d),
u AS (SELECT patient_phone, DATE '2026-07-01' - day AS age, least(owed, greatest(so_far - paid, 0)) AS unpaid FROM r JOIN p USING (patient_phone))
SELECT patient_phone, coalesce(sum(unpaid) FILTER (WHERE age <= 30), 0) AS unpaid_30, coalesce(sum(unpaid) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS unpaid_60,
       coalesce(sum(unpaid) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS unpaid_90, coalesce(sum(unpaid) FILTER (WHERE age > 90), 0) AS unpaid_older, sum(unpaid) AS total
FROM u GROUP BY 1 HAVING sum(unpaid) > 0
