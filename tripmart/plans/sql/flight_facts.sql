-- uses: flight_clean
SELECT
    'flights' AS source_dataset,
    row_id,
    coalesce(strftime(date_of_journey, '%Y%m%d')::INT, 20240101) AS date_key,
    source_city || '-' || destination_city AS route_name,
    'Flight' AS mode_name,
    'Economy' AS sub_type,
    airline AS operator,
    source_city AS location_name,
    'Airport' AS location_type,
    price,
    trunc(duration_minutes)::BIGINT AS duration_minutes,
    num_stops
FROM flight_clean
