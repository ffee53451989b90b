-- uses: csv_landed_lines
SELECT
    file_id,
    line_no,
    nullif(fields[list_position(header, 'airline')], '') AS airline,
    nullif(fields[list_position(header, 'date_of_journey')], '') AS date_of_journey,
    nullif(fields[list_position(header, 'source_city')], '') AS source_city,
    nullif(fields[list_position(header, 'destination_city')], '') AS destination_city,
    nullif(fields[list_position(header, 'route')], '') AS route,
    nullif(fields[list_position(header, 'dep_time')], '') AS dep_time,
    nullif(fields[list_position(header, 'arrival_time')], '') AS arrival_time,
    nullif(fields[list_position(header, 'duration')], '') AS duration,
    nullif(fields[list_position(header, 'total_stops')], '') AS total_stops,
    nullif(fields[list_position(header, 'additional_info')], '') AS additional_info,
    nullif(fields[list_position(header, 'price')], '') AS price,
    nullif(fields[list_position(header, 'passengers')], '') AS passengers
FROM csv_landed_lines
WHERE dataset = 'flights'
