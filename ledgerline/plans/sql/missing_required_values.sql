-- NULL count of every required column of every table.
SELECT 'airports' AS table_name, unnest([{'column_name': 'airport_code', 'missing': count(*) FILTER (WHERE "airport_code" IS NULL)}, {'column_name': 'airport_name', 'missing': count(*) FILTER (WHERE "airport_name" IS NULL)}, {'column_name': 'city', 'missing': count(*) FILTER (WHERE "city" IS NULL)}, {'column_name': 'country', 'missing': count(*) FILTER (WHERE "country" IS NULL)}, {'column_name': 'continent', 'missing': count(*) FILTER (WHERE "continent" IS NULL)}, {'column_name': 'airport_timezone', 'missing': count(*) FILTER (WHERE "airport_timezone" IS NULL)}], recursive := true) FROM airports
UNION ALL
SELECT 'aircrafts' AS table_name, unnest([{'column_name': 'registration_number', 'missing': count(*) FILTER (WHERE "registration_number" IS NULL)}, {'column_name': 'plane_type', 'missing': count(*) FILTER (WHERE "plane_type" IS NULL)}, {'column_name': 'total_first_class_seats', 'missing': count(*) FILTER (WHERE "total_first_class_seats" IS NULL)}, {'column_name': 'total_business_seats', 'missing': count(*) FILTER (WHERE "total_business_seats" IS NULL)}, {'column_name': 'operating_cost_per_hour', 'missing': count(*) FILTER (WHERE "operating_cost_per_hour" IS NULL)}, {'column_name': 'business_rows_from', 'missing': count(*) FILTER (WHERE "business_rows_from" IS NULL)}, {'column_name': 'business_rows_to', 'missing': count(*) FILTER (WHERE "business_rows_to" IS NULL)}, {'column_name': 'business_letters', 'missing': count(*) FILTER (WHERE "business_letters" IS NULL)}], recursive := true) FROM aircrafts
UNION ALL
SELECT 'routes' AS table_name, unnest([{'column_name': 'flight_number', 'missing': count(*) FILTER (WHERE "flight_number" IS NULL)}, {'column_name': 'aircraft_registration', 'missing': count(*) FILTER (WHERE "aircraft_registration" IS NULL)}, {'column_name': 'origin_airport', 'missing': count(*) FILTER (WHERE "origin_airport" IS NULL)}, {'column_name': 'destination_airport', 'missing': count(*) FILTER (WHERE "destination_airport" IS NULL)}, {'column_name': 'first_departure', 'missing': count(*) FILTER (WHERE "first_departure" IS NULL)}, {'column_name': 'schedule_end', 'missing': count(*) FILTER (WHERE "schedule_end" IS NULL)}, {'column_name': 'step_days', 'missing': count(*) FILTER (WHERE "step_days" IS NULL)}, {'column_name': 'duration_minutes', 'missing': count(*) FILTER (WHERE "duration_minutes" IS NULL)}, {'column_name': 'first_class_fare', 'missing': count(*) FILTER (WHERE "first_class_fare" IS NULL)}, {'column_name': 'business_class_fare', 'missing': count(*) FILTER (WHERE "business_class_fare" IS NULL)}], recursive := true) FROM routes
UNION ALL
SELECT 'flightschedule' AS table_name, unnest([{'column_name': 'flight_number', 'missing': count(*) FILTER (WHERE "flight_number" IS NULL)}, {'column_name': 'aircraft_registration', 'missing': count(*) FILTER (WHERE "aircraft_registration" IS NULL)}, {'column_name': 'origin_airport', 'missing': count(*) FILTER (WHERE "origin_airport" IS NULL)}, {'column_name': 'destination_airport', 'missing': count(*) FILTER (WHERE "destination_airport" IS NULL)}, {'column_name': 'departure_time', 'missing': count(*) FILTER (WHERE "departure_time" IS NULL)}, {'column_name': 'arrival_time', 'missing': count(*) FILTER (WHERE "arrival_time" IS NULL)}, {'column_name': 'first_class_fare', 'missing': count(*) FILTER (WHERE "first_class_fare" IS NULL)}, {'column_name': 'business_class_fare', 'missing': count(*) FILTER (WHERE "business_class_fare" IS NULL)}], recursive := true) FROM flightschedule
UNION ALL
SELECT 'passengers' AS table_name, unnest([{'column_name': 'passport_number', 'missing': count(*) FILTER (WHERE "passport_number" IS NULL)}, {'column_name': 'passport_country', 'missing': count(*) FILTER (WHERE "passport_country" IS NULL)}, {'column_name': 'first_name', 'missing': count(*) FILTER (WHERE "first_name" IS NULL)}, {'column_name': 'last_name', 'missing': count(*) FILTER (WHERE "last_name" IS NULL)}, {'column_name': 'passport_expire_date', 'missing': count(*) FILTER (WHERE "passport_expire_date" IS NULL)}], recursive := true) FROM passengers
UNION ALL
SELECT 'reservations' AS table_name, unnest([{'column_name': 'booking_reference', 'missing': count(*) FILTER (WHERE "booking_reference" IS NULL)}, {'column_name': 'booking_date', 'missing': count(*) FILTER (WHERE "booking_date" IS NULL)}], recursive := true) FROM reservations
UNION ALL
SELECT 'reservation_passengers' AS table_name, unnest([{'column_name': 'booking_reference', 'missing': count(*) FILTER (WHERE "booking_reference" IS NULL)}, {'column_name': 'passport_number', 'missing': count(*) FILTER (WHERE "passport_number" IS NULL)}, {'column_name': 'passport_country', 'missing': count(*) FILTER (WHERE "passport_country" IS NULL)}, {'column_name': 'seat_number', 'missing': count(*) FILTER (WHERE "seat_number" IS NULL)}, {'column_name': 'service_class', 'missing': count(*) FILTER (WHERE "service_class" IS NULL)}], recursive := true) FROM reservation_passengers
UNION ALL
SELECT 'dentists' AS table_name, unnest([{'column_name': 'first_name', 'missing': count(*) FILTER (WHERE "first_name" IS NULL)}, {'column_name': 'last_name', 'missing': count(*) FILTER (WHERE "last_name" IS NULL)}, {'column_name': 'dentist_license', 'missing': count(*) FILTER (WHERE "dentist_license" IS NULL)}, {'column_name': 'phone_number', 'missing': count(*) FILTER (WHERE "phone_number" IS NULL)}, {'column_name': 'hire_date', 'missing': count(*) FILTER (WHERE "hire_date" IS NULL)}], recursive := true) FROM dentists
UNION ALL
SELECT 'treatments' AS table_name, unnest([{'column_name': 'treatment_name', 'missing': count(*) FILTER (WHERE "treatment_name" IS NULL)}, {'column_name': 'treatment_cost', 'missing': count(*) FILTER (WHERE "treatment_cost" IS NULL)}, {'column_name': 'cost_updated', 'missing': count(*) FILTER (WHERE "cost_updated" IS NULL)}, {'column_name': 'treatment_duration_min', 'missing': count(*) FILTER (WHERE "treatment_duration_min" IS NULL)}], recursive := true) FROM treatments
UNION ALL
SELECT 'dentist_specialties' AS table_name, unnest([{'column_name': 'dentist_license', 'missing': count(*) FILTER (WHERE "dentist_license" IS NULL)}, {'column_name': 'treatment_name', 'missing': count(*) FILTER (WHERE "treatment_name" IS NULL)}], recursive := true) FROM dentist_specialties
UNION ALL
SELECT 'appointments' AS table_name, unnest([{'column_name': 'appointment_id', 'missing': count(*) FILTER (WHERE "appointment_id" IS NULL)}, {'column_name': 'patient_phone', 'missing': count(*) FILTER (WHERE "patient_phone" IS NULL)}, {'column_name': 'dentist_license', 'missing': count(*) FILTER (WHERE "dentist_license" IS NULL)}, {'column_name': 'treatment_name', 'missing': count(*) FILTER (WHERE "treatment_name" IS NULL)}, {'column_name': 'appointment_period', 'missing': count(*) FILTER (WHERE "appointment_period" IS NULL)}, {'column_name': 'reminder_sent', 'missing': count(*) FILTER (WHERE "reminder_sent" IS NULL)}, {'column_name': 'checked_in', 'missing': count(*) FILTER (WHERE "checked_in" IS NULL)}], recursive := true) FROM appointments
UNION ALL
SELECT 'appointment_treatments' AS table_name, unnest([{'column_name': 'appointment_id', 'missing': count(*) FILTER (WHERE "appointment_id" IS NULL)}, {'column_name': 'treatment_name', 'missing': count(*) FILTER (WHERE "treatment_name" IS NULL)}, {'column_name': 'dentist_license', 'missing': count(*) FILTER (WHERE "dentist_license" IS NULL)}, {'column_name': 'number_treatments', 'missing': count(*) FILTER (WHERE "number_treatments" IS NULL)}, {'column_name': 'appointment_cost', 'missing': count(*) FILTER (WHERE "appointment_cost" IS NULL)}], recursive := true) FROM appointment_treatments
