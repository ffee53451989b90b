WITH numbers AS (
    SELECT measure, $number(raw_text) AS value
    FROM bus_trips UNPIVOT INCLUDE NULLS (raw_text FOR measure IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT
    measure,
    count(value) AS value_count,
    count(numbers.measure) - count(value) AS missing_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    median(value) AS median_value,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM unnest([
    'capacity', 'passengers', 'occupancy_rate', 'distance_km', 'fare_per_passenger', 'revenue', 'fuel_consumed_liters'
]) AS measures (measure)
LEFT JOIN numbers USING (measure)
GROUP BY measure
