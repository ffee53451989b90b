-- uses: csv_landed_lines
SELECT
    file_id,
    line_no,
    nullif(fields[list_position(header, 'train_no')], '') AS train_no,
    nullif(fields[list_position(header, 'train_name')], '') AS train_name,
    nullif(fields[list_position(header, 'source_station')], '') AS source_station,
    nullif(fields[list_position(header, 'departure_time')], '') AS departure_time,
    nullif(fields[list_position(header, 'arrival_time')], '') AS arrival_time,
    nullif(fields[list_position(header, 'distance_km')], '') AS distance_km,
    nullif(fields[list_position(header, 'destination_station')], '') AS destination_station,
    nullif(fields[list_position(header, 'days_of_week')], '') AS days_of_week,
    nullif(fields[list_position(header, 'classes')], '') AS classes,
    nullif(fields[list_position(header, 'intermediate_stops')], '') AS intermediate_stops,
    nullif(fields[list_position(header, 'passengers')], '') AS passengers
FROM csv_landed_lines
WHERE dataset = 'rail'
