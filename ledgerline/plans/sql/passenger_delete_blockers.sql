-- Tickets blocking deletion of the placeholder passenger.
SELECT DISTINCT * FROM reservation_passengers WHERE passport_number = '000000000' AND passport_country = 'Unknown'
