-- Rows changed when every booking reference gets the suffix '-1'.
SELECT 'reservations' AS table_name, booking_reference AS old_value, booking_reference || '-1' AS new_value, count(*) AS rows
FROM (SELECT DISTINCT * FROM reservations) WHERE booking_reference IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'reservation_passengers', booking_reference, booking_reference || '-1', count(*)
FROM (SELECT DISTINCT * FROM reservation_passengers)
WHERE booking_reference IN (SELECT booking_reference FROM reservations) GROUP BY 1, 2, 3
