-- uses: csv_landed_lines
SELECT
    file_id,
    line_no,
    nullif(fields[list_position(header, 'bus_id')], '') AS bus_id,
    nullif(fields[list_position(header, 'route')], '') AS route,
    nullif(fields[list_position(header, 'bus_type')], '') AS bus_type,
    nullif(fields[list_position(header, 'depot')], '') AS depot,
    nullif(fields[list_position(header, 'trip_date')], '') AS trip_date,
    nullif(fields[list_position(header, 'capacity')], '') AS capacity,
    nullif(fields[list_position(header, 'passengers')], '') AS passengers,
    nullif(fields[list_position(header, 'occupancy_rate')], '') AS occupancy_rate,
    nullif(fields[list_position(header, 'distance_km')], '') AS distance_km,
    nullif(fields[list_position(header, 'fare_per_passenger')], '') AS fare_per_passenger,
    nullif(fields[list_position(header, 'revenue')], '') AS revenue,
    nullif(fields[list_position(header, 'fuel_consumed_liters')], '') AS fuel_consumed_liters,
    nullif(fields[list_position(header, 'month_name')], '') AS month_name,
    nullif(fields[list_position(header, 'day_of_week')], '') AS day_of_week
FROM csv_landed_lines
WHERE dataset = 'bus'
