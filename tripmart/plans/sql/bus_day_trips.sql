-- uses: bus_facts
SELECT
    row_id, DATE '2024-11-01' AS full_date, route_name, passenger_count, capacity, occupancy_rate,
    row_number() OVER (ORDER BY passenger_count DESC, row_id) AS trip_rank
FROM bus_facts
WHERE date_key = 20241101
