-- Tickets referring to a missing booking or passenger.
WITH tk AS (SELECT DISTINCT * FROM reservation_passengers)
SELECT *, 'booking' AS reference FROM tk
WHERE booking_reference IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.booking_reference = tk.booking_reference)
UNION ALL
SELECT *, 'passenger' FROM tk
WHERE passport_number IS NOT NULL AND passport_country IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM passengers p WHERE p.passport_number = tk.passport_number AND p.passport_country = tk.passport_country)
