-- uses: bus_filled, bus_passenger_limit
SELECT * REPLACE (least(passengers, (SELECT upper_limit FROM bus_passenger_limit)) AS passengers)
FROM bus_filled
