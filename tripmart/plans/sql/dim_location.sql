-- uses: bus_clean, rail_clean, flight_clean
SELECT
    row_number() OVER (ORDER BY location_name, location_type) AS location_key,
    *,
    location_name AS city,
    CASE WHEN location_type = 'Depot' THEN 'Home State' END AS state
FROM (
    SELECT depot AS location_name, 'Depot' AS location_type FROM bus_clean
    UNION SELECT unnest([source_city, destination_city]), 'Airport' FROM flight_clean
    UNION SELECT unnest([source_station, destination_station]), 'Station' FROM rail_clean
)
