-- uses: bus_parsed
SELECT * EXCLUDE (row_id) FROM bus_parsed WHERE trip_date IS NOT NULL
