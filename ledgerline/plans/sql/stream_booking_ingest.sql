-- The landed bookings: every distinct reservations row once.
SELECT DISTINCT booking_reference, flight_number, departure_time, booking_date FROM reservations
