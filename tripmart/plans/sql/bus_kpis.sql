-- uses: bus_facts
SELECT
    count(DISTINCT route_name) AS total_routes,
    count(*) AS total_trips,
    sum(passenger_count)::BIGINT AS total_passengers,
    avg(passenger_count) AS avg_demand_per_trip,
    max(passenger_count) AS peak_demand,
    min(passenger_count) AS min_demand,
    sum(revenue) AS total_revenue,
    avg(revenue) AS avg_revenue_per_trip,
    avg(occupancy_rate) AS avg_occupancy_pct
FROM bus_facts
