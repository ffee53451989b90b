-- uses: bus_clean
SELECT
    'bus' AS source_dataset,
    row_id,
    strftime(trip_date, '%Y%m%d')::INT AS date_key,
    route AS route_name,
    'Bus' AS mode_name,
    bus_type AS sub_type,
    'Bus Operator' AS operator,
    depot AS location_name,
    'Depot' AS location_type,
    trunc(passengers)::BIGINT AS passenger_count,
    trunc(capacity)::BIGINT AS capacity,
    (trunc(capacity) - trunc(passengers))::BIGINT AS seats_remaining,
    occupancy_rate,
    distance_km,
    revenue,
    fare_per_passenger,
    fuel_consumed_liters AS fuel_liters
FROM bus_clean
