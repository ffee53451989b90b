-- uses: trip_facts
SELECT
    mode_name,
    count(*) AS record_count,
    sum(passenger_count)::BIGINT AS total_passengers,
    sum(revenue) AS total_revenue,
    avg(price) AS avg_price
FROM trip_facts
GROUP BY mode_name
