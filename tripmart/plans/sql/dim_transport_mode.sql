-- uses: bus_clean, flight_clean
SELECT row_number() OVER (ORDER BY mode_name, sub_type, operator) AS mode_key, *
FROM (
    SELECT 'Bus' AS mode_name, bus_type AS sub_type, 'Bus Operator' AS operator FROM bus_clean
    UNION SELECT 'Flight', 'Economy', airline FROM flight_clean
    UNION SELECT 'Railway', 'Train', 'Rail Operator'
)
