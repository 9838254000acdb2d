-- Tickets left after cancelling the bookings made after their flight departed.
WITH doomed AS (SELECT DISTINCT booking_reference FROM reservations
                WHERE booking_date > CAST(timezone('UTC', departure_time) AS TIMESTAMP))
SELECT * FROM (SELECT DISTINCT * FROM reservation_passengers) t
WHERE booking_reference IS NULL OR booking_reference NOT IN (SELECT booking_reference FROM doomed)
