-- Revenue per class and exact cost per distinct flight row.
WITH fs AS (SELECT DISTINCT * FROM flightschedule),
rp AS (SELECT DISTINCT * FROM reservation_passengers),
r AS (SELECT DISTINCT * FROM reservations),
ac AS (SELECT DISTINCT * FROM aircrafts),
cnt AS (
  SELECT r.flight_number, r.departure_time,
         count(*) FILTER (WHERE rp.service_class = 'First') AS nf,
         count(*) FILTER (WHERE rp.service_class = 'Business') AS nb
  FROM rp JOIN r ON rp.booking_reference = r.booking_reference
  GROUP BY 1, 2),
num AS (
  SELECT fs.*, coalesce(cnt.nf, 0) AS nf, coalesce(cnt.nb, 0) AS nb,
         CAST(epoch_us(fs.arrival_time) - epoch_us(fs.departure_time) AS HUGEINT) * ac.operating_cost_per_hour AS n
  FROM fs LEFT JOIN cnt USING (flight_number, departure_time)
  LEFT JOIN ac ON ac.registration_number = fs.aircraft_registration)
SELECT flight_number, departure_time, arrival_time, aircraft_registration,
  CAST(nf * first_class_fare AS DECIMAL(20,2)) AS first_class_revenue,
  CAST(nb * business_class_fare AS DECIMAL(20,2)) AS business_class_revenue,
  CAST(nf * first_class_fare + nb * business_class_fare AS DECIMAL(20,2)) AS revenue,
  CAST(CAST(sign(n) * ((abs(n) * 100 + 1800000000) // 3600000000) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(20,2)) AS cost
FROM num
