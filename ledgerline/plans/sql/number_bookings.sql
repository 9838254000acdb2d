-- Booking numbers in reference order by code point.
SELECT booking_reference, row_number() OVER (ORDER BY booking_reference COLLATE "C") AS booking_num
FROM (SELECT DISTINCT booking_reference FROM reservations)
