-- One row: totals over all flights, cost summed before rounding.
WITH fs AS (SELECT DISTINCT * FROM flightschedule),
rp AS (SELECT DISTINCT * FROM reservation_passengers),
r AS (SELECT DISTINCT * FROM reservations),
ac AS (SELECT DISTINCT * FROM aircrafts),
cnt AS (
  SELECT r.flight_number, r.departure_time,
         count(*) FILTER (WHERE rp.service_class = 'First') AS nf,
         count(*) FILTER (WHERE rp.service_class = 'Business') AS nb
  FROM rp JOIN r ON rp.booking_reference = r.booking_reference GROUP BY 1, 2),
per AS (
  SELECT coalesce(cnt.nf, 0) * fs.first_class_fare + coalesce(cnt.nb, 0) * fs.business_class_fare AS revenue,
         CAST(epoch_us(fs.arrival_time) - epoch_us(fs.departure_time) AS HUGEINT) * ac.operating_cost_per_hour AS n
  FROM fs LEFT JOIN cnt USING (flight_number, departure_time)
  LEFT JOIN ac ON ac.registration_number = fs.aircraft_registration),
tot AS (
  SELECT CAST(sum(revenue) AS DECIMAL(30,2)) AS total_revenue,
         CAST(CAST(sign(sum(n)) * ((abs(sum(n)) * 100 + 1800000000) // 3600000000) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(30,2)) AS total_cost
  FROM per)
SELECT total_revenue, total_cost, CAST(total_revenue - total_cost AS DECIMAL(30,2)) AS profit,
  CASE WHEN total_revenue > total_cost THEN 'Yes, profitable' ELSE 'No, unprofitable' END AS is_profitable
FROM tot
