-- uses: timeline
SELECT
    split,
    transport_mode,
    count(*) AS trips,
    min(trip_date) AS first_date,
    max(trip_date) AS last_date,
    avg(passengers) AS avg_passengers
FROM timeline
GROUP BY split, transport_mode
