-- Flights, block hours and cost per aircraft and UTC month.
WITH fs AS (SELECT DISTINCT * FROM flightschedule WHERE arrival_time > departure_time),
g AS (SELECT aircraft_registration, strftime(timezone('UTC', departure_time), '%Y-%m') AS month, count(*) AS flights,
             sum((epoch_us(arrival_time) - epoch_us(departure_time)) / 3600000000.0) AS block_hours
      FROM fs GROUP BY 1, 2)
SELECT g.*, g.block_hours * a.operating_cost_per_hour AS cost
FROM g LEFT JOIN (SELECT DISTINCT registration_number, operating_cost_per_hour FROM aircrafts) a
  ON a.registration_number = g.aircraft_registration
