-- Rows breaking flight-time, ticket-class and passport-expiry rules (as of 2026-01-01).
SELECT 'flightschedule' AS table_name, 'flight_times' AS rule,
       flight_number || '|' || strftime(timezone('UTC', departure_time), '%Y-%m-%d %H:%M:%S') AS row_text,
       strftime(timezone('UTC', departure_time), '%Y-%m-%d %H:%M:%S') || '/' || strftime(timezone('UTC', arrival_time), '%Y-%m-%d %H:%M:%S') AS detail
FROM (SELECT DISTINCT * FROM flightschedule) WHERE NOT coalesce(departure_time < arrival_time, true)
UNION ALL
SELECT 'reservation_passengers', 'ticket_class', booking_reference || '|' || passport_number || '|' || passport_country, service_class
FROM (SELECT DISTINCT * FROM reservation_passengers) WHERE NOT coalesce(service_class IN ('First', 'Business'), true)
UNION ALL
SELECT 'passengers', 'passport_expiry', passport_number || '|' || passport_country, strftime(passport_expire_date, '%Y-%m-%d')
FROM (SELECT DISTINCT * FROM passengers) WHERE NOT coalesce(passport_expire_date > DATE '2026-01-01', true)
