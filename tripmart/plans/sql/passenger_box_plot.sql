-- uses: bus_clean
SELECT
    count(*) AS trips,
    min(passengers) AS min_value,
    min(passengers) FILTER (passengers >= q[1] - 1.5 * (q[3] - q[1])) AS lower_whisker,
    min(q[1]) AS q1,
    min(q[2]) AS median_value,
    min(q[3]) AS q3,
    max(passengers) FILTER (passengers <= q[3] + 1.5 * (q[3] - q[1])) AS upper_whisker,
    max(passengers) AS max_value,
    count(*) FILTER (passengers < q[1] - 1.5 * (q[3] - q[1])) AS low_outliers,
    count(*) FILTER (passengers > q[3] + 1.5 * (q[3] - q[1])) AS high_outliers
FROM (SELECT passengers, (SELECT quantile_cont(passengers, [0.25, 0.5, 0.75]) FROM bus_clean) AS q FROM bus_clean)
