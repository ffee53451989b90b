-- uses: flight_facts
SELECT
    (row_number() OVER (ORDER BY avg(price) DESC NULLS LAST, route_name))::INT AS price_rank,
    route_name,
    count(*) AS flight_count,
    avg(price) AS avg_price,
    min(price) AS cheapest_price,
    max(price) AS most_expensive,
    avg(num_stops) AS avg_stops,
    avg(duration_minutes) AS avg_duration_min
FROM flight_facts
GROUP BY route_name
QUALIFY price_rank <= 20
