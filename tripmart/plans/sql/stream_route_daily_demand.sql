-- uses: bus_parsed
SELECT
    route,
    trip_date,
    count(*) AS trips,
    count(passengers) AS counted_trips,
    sum(if(passengers < 0, 0, passengers)) AS total_passengers,
    max(if(passengers < 0, 0, passengers)) AS peak_passengers,
    sum(revenue) AS total_revenue
FROM bus_parsed
WHERE trip_date IS NOT NULL
GROUP BY route, trip_date
