-- One ticket per key: smallest class, then seat, NULLs last.
SELECT booking_reference, passport_number, passport_country, seat_number, service_class FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_reference, passport_number, passport_country
                               ORDER BY service_class COLLATE "C" NULLS LAST, seat_number COLLATE "C" NULLS LAST) AS rn
  FROM reservation_passengers) WHERE rn = 1
