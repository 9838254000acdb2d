-- Aircraft whose declared class totals differ from the layout.
WITH sm AS (SELECT * FROM {{seat_map}}),
c AS (SELECT aircraft_registration, count(*) FILTER (WHERE service_class = 'First') AS f,
             count(*) FILTER (WHERE service_class = 'Business') AS b FROM sm GROUP BY 1)
SELECT a.registration_number, a.total_first_class_seats, coalesce(c.f, 0) AS layout_first_seats,
       a.total_business_seats, coalesce(c.b, 0) AS layout_business_seats
FROM (SELECT DISTINCT * FROM aircrafts) a LEFT JOIN c ON c.aircraft_registration = a.registration_number
WHERE a.total_first_class_seats IS DISTINCT FROM coalesce(c.f, 0) OR a.total_business_seats IS DISTINCT FROM coalesce(c.b, 0)
