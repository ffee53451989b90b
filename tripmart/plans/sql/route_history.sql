-- uses: timeline
SELECT
    transport_mode,
    route,
    count(*) AS trips,
    max(trip_date) AS last_date,
    max(passengers) FILTER (back = 1) AS lag_1,
    max(passengers) FILTER (back = 7) AS lag_7,
    avg(passengers) FILTER (back <= 7) AS rolling_mean_7,
    avg(passengers) FILTER (back <= 14) AS rolling_mean_14,
    max(passengers) FILTER (back <= 7) AS rolling_max_7,
    min(passengers) FILTER (back <= 7) AS rolling_min_7,
    stddev_samp(passengers) FILTER (back <= 7) AS rolling_std_7,
    avg(passengers) AS route_mean,
    median(passengers) AS route_median
FROM (SELECT *, row_number() OVER (PARTITION BY transport_mode, route ORDER BY trip_no DESC) AS back FROM timeline)
GROUP BY transport_mode, route
