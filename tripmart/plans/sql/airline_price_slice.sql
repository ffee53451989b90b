-- uses: flight_facts
SELECT
    operator AS airline,
    count(*) AS flight_count,
    avg(price) AS avg_price,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(duration_minutes) AS avg_duration_min,
    avg(num_stops) AS avg_stops
FROM flight_facts
GROUP BY operator
