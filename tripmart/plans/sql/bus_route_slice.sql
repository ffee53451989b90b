-- uses: bus_facts
SELECT
    route_name,
    count(*) AS trip_count,
    sum(passenger_count)::BIGINT AS total_passengers,
    avg(occupancy_rate) AS avg_occupancy_pct,
    sum(revenue) AS total_revenue,
    avg(distance_km) AS avg_distance_km,
    row_number() OVER (ORDER BY sum(passenger_count) DESC, route_name) AS demand_rank
FROM bus_facts
GROUP BY route_name
