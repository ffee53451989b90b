-- uses: bus_facts, flight_facts, rail_clean, rail_service_flags
SELECT * FROM bus_facts
UNION ALL BY NAME
SELECT * FROM flight_facts
UNION ALL BY NAME
SELECT
    'railways' AS source_dataset,
    row_id,
    20240101 AS date_key,
    source_station || '-' || destination_station AS route_name,
    'Railway' AS mode_name,
    'Train' AS sub_type,
    'Rail Operator' AS operator,
    source_station AS location_name,
    'Station' AS location_type,
    duration_minutes,
    distance_km AS train_distance_km,
    num_classes
FROM rail_clean JOIN rail_service_flags USING (row_id)
