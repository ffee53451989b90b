-- uses: unified_trips
SELECT
    transport_mode,
    route,
    avg(passengers) AS avg_passengers,
    max(passengers) AS max_passengers,
    min(passengers) AS min_passengers,
    coalesce(stddev_samp(passengers), 0) AS std_passengers,
    count(*) AS trip_count,
    coalesce(avg(occupancy_rate), 0) AS avg_occupancy,
    coalesce(avg(distance_km), 0) AS avg_distance_km,
    coalesce(avg(fare_per_passenger), 0) AS avg_fare
FROM unified_trips
GROUP BY transport_mode, route
