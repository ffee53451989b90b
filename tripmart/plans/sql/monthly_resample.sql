-- uses: bus_clean
SELECT last_day(month_start) AS month_end, count(passengers) AS trips, avg(passengers) AS avg_passengers
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(trip_date)), max(trip_date), INTERVAL 1 MONTH)) AS month_start
    FROM bus_clean
)
LEFT JOIN bus_clean ON date_trunc('month', trip_date) = month_start
GROUP BY month_start
