-- uses: bus_facts, calendar_days
SELECT
    (row_number() OVER (ORDER BY sum(revenue) DESC, route_name, day_name))::INT AS revenue_rank,
    route_name,
    day_name,
    sum(revenue) AS total_revenue,
    sum(passenger_count)::BIGINT AS total_passengers,
    avg(occupancy_rate) AS avg_occupancy
FROM bus_facts JOIN calendar_days USING (date_key)
WHERE is_weekend = 1
GROUP BY route_name, day_name
QUALIFY revenue_rank <= 20
