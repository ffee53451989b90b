-- uses: bus_clean, rail_clean, flight_clean, flight_features
SELECT
    'Bus' AS transport_mode, row_id, trip_date, route, bus_type AS mode_type, depot AS operator,
    passengers, capacity, distance_km, fare_per_passenger, occupancy_rate
FROM bus_clean
UNION ALL
SELECT
    'Rail', row_id, NULL, source_station || '-' || destination_station, train_type, substr(train_name, 1, 20),
    passengers,
    CASE WHEN distance_km > 1000 THEN 800 WHEN distance_km > 400 THEN 500 ELSE 200 END AS seats,
    distance_km,
    greatest(distance_km / 2, 30),
    least(100 * passengers / seats, 100)
FROM rail_clean
UNION ALL
SELECT
    'Air', row_id, date_of_journey, route_pair, airline, airline,
    passengers,
    CASE airline_tier WHEN 1 THEN 250 WHEN 3 THEN 72 ELSE 160 END AS seats,
    8.5 * duration_minutes,
    price,
    least(100 * passengers / seats, 100)
FROM flight_clean JOIN flight_features USING (row_id)
