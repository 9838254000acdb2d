-- Every departure of flight ZQ00000 in time order.
SELECT flight_number, aircraft_registration, origin_airport, destination_airport, departure_time, arrival_time,
       first_class_fare, business_class_fare
FROM (SELECT DISTINCT * FROM flightschedule) WHERE flight_number = 'ZQ00000'
ORDER BY departure_time, arrival_time
