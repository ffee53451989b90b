-- uses: bus_parsed, rail_parsed, flights_parsed
WITH cells AS (
    SELECT 'bus' AS source_dataset, column_name, value
    FROM bus_parsed UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        capacity, passengers, occupancy_rate, distance_km, fare_per_passenger, revenue, fuel_consumed_liters
    ))
    WHERE trip_date IS NOT NULL
    UNION ALL
    SELECT 'railways', column_name, value
    FROM rail_parsed UNPIVOT INCLUDE NULLS (value FOR column_name IN (distance_km, passengers))
    UNION ALL
    SELECT 'flights', column_name, value
    FROM flights_parsed UNPIVOT INCLUDE NULLS (value FOR column_name IN (duration_minutes, passengers))
),
filled_columns (source_dataset, column_name, last_resort) AS (
    VALUES
        ('bus', 'capacity', 0), ('bus', 'passengers', 0), ('bus', 'occupancy_rate', 0), ('bus', 'distance_km', 0),
        ('bus', 'fare_per_passenger', 0), ('bus', 'revenue', 0), ('bus', 'fuel_consumed_liters', 0),
        ('railways', 'distance_km', 500), ('railways', 'passengers', 0),
        ('flights', 'duration_minutes', 60), ('flights', 'passengers', 0)
)
SELECT
    source_dataset,
    column_name,
    count(cells.column_name) - count(value) AS values_filled,
    coalesce(median(value), last_resort) AS fill_value,
    count(cells.column_name) AS clean_rows
FROM filled_columns LEFT JOIN cells USING (source_dataset, column_name)
GROUP BY source_dataset, column_name, last_resort
