-- uses: bus_parsed
SELECT
    route,
    count(*) AS trips,
    max(trip_date) AS last_date,
    max(demand) FILTER (back = 1) AS lag_1,
    max(demand) FILTER (back = 7) AS lag_7,
    avg(demand) FILTER (back <= 7) AS rolling_mean_7,
    avg(demand) FILTER (back <= 14) AS rolling_mean_14,
    max(demand) FILTER (back <= 7) AS rolling_max_7,
    min(demand) FILTER (back <= 7) AS rolling_min_7,
    stddev_samp(demand) FILTER (back <= 7) AS rolling_std_7,
    avg(demand) AS route_mean
FROM (
    SELECT
        route,
        trip_date,
        greatest(passengers, 0) AS demand,
        row_number() OVER (PARTITION BY route ORDER BY trip_date DESC, row_id DESC) AS back
    FROM bus_parsed
    WHERE trip_date IS NOT NULL AND passengers IS NOT NULL
)
GROUP BY route
