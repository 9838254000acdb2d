-- Each month's balance is summed anew over all entries up to its end.
WITH e AS (SELECT *, strftime(day, '%Y-%m') AS month FROM {{billing_entries}}),
m AS (SELECT patient_phone, month, sum(charged) AS charged, sum(paid) AS paid FROM e GROUP BY 1, 2)
SELECT m.patient_phone, m.month, any_value(m.charged) AS charged, any_value(m.paid) AS paid, sum(b.charged - b.paid) AS balance
FROM m JOIN m b ON b.patient_phone = m.patient_phone AND b.month <= m.month GROUP BY 1, 2
