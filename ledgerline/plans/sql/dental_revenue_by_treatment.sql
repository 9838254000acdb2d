-- Lines, treatments and billed amount per stored treatment name.
SELECT treatment_name, count(*) AS lines, CAST(sum(number_treatments) AS BIGINT) AS treatments,
       CAST(sum(appointment_cost) AS DECIMAL(30,2)) AS billed
FROM (SELECT DISTINCT * FROM appointment_treatments) GROUP BY 1
