SELECT aircraft_registration, seat_number, CASE WHEN min(pri) = 0 THEN 'First' ELSE 'Business' END AS service_class
FROM (
  SELECT reg AS aircraft_registration, CAST(r AS VARCHAR) || unnest(ls) AS seat_number, pri
  FROM (
    SELECT registration_number AS reg, unnest(range(first_rows_from, first_rows_to + 1)) AS r,
           list_distinct(first_letters) AS ls, 0 AS pri
    FROM (SELECT DISTINCT * FROM aircrafts)
    WHERE first_rows_from IS NOT NULL AND first_rows_to IS NOT NULL AND first_letters IS NOT NULL
    UNION ALL
    SELECT registration_number, unnest(range(business_rows_from, business_rows_to + 1)),
           list_distinct(business_letters), 1
    FROM (SELECT DISTINCT * FROM aircrafts)
    WHERE business_rows_from IS NOT NULL AND business_rows_to IS NOT NULL AND business_letters IS NOT NULL))
GROUP BY 1, 2
