-- uses: route_features, dim_route
SELECT
    * EXCLUDE (demand, occupancy, fare),
    CASE WHEN demand >= 200 THEN 'Trunk' WHEN demand >= 70 THEN 'Medium' ELSE 'Regional' END AS demand_band,
    CASE WHEN occupancy >= 92 THEN 'Critical' WHEN occupancy >= 85 THEN 'High' ELSE 'Balanced' END AS occupancy_band,
    CASE WHEN fare >= 3000 THEN 'Premium' WHEN fare >= 500 THEN 'Express' ELSE 'Basic' END AS fare_band,
    row_number() OVER (ORDER BY demand DESC, transport_mode, route) AS demand_rank,
    row_number() OVER (ORDER BY occupancy DESC, transport_mode, route) AS occupancy_rank,
    row_number() OVER (ORDER BY fare DESC, transport_mode, route) AS fare_rank,
    greatest(ceil(demand / 50), 1)::BIGINT AS recommended_fleet
FROM (
    SELECT
        transport_mode,
        route,
        origin.hub_name AS from_hub,
        destination.hub_name AS to_hub,
        origin.in_home_region AND destination.in_home_region AS is_regional,
        avg_passengers,
        avg_occupancy,
        avg_fare,
        round(avg_passengers, 6) AS demand,
        round(avg_occupancy, 6) AS occupancy,
        round(avg_fare, 6) AS fare
    FROM route_features
    JOIN dim_route ON route_name = route
    JOIN transit_hubs origin ON origin.hub_name = source_city
    JOIN transit_hubs destination ON destination.hub_name = destination_city
)
