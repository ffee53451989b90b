-- uses: trip_facts, dim_route, dim_transport_mode, dim_location
SELECT
    xor(row_id, CASE source_dataset
        WHEN 'railways' THEN '0x2545F4914F6CDD1D'::BIGINT WHEN 'flights' THEN '0x5851F42D4C957F2D'::BIGINT ELSE 0
    END) AS fact_id,
    source_dataset, row_id, date_key, route_key, mode_key, location_key,
    trip_facts.* EXCLUDE (source_dataset, row_id, date_key, location_type)
FROM trip_facts
JOIN dim_route USING (route_name)
JOIN dim_transport_mode USING (mode_name, sub_type, operator)
JOIN dim_location USING (location_name, location_type)
