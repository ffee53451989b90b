-- uses: bus_facts, calendar_days
SELECT
    route_name,
    day_name,
    avg(passenger_count) AS avg_passengers,
    sum(passenger_count)::BIGINT AS total_passengers,
    avg(occupancy_rate) AS avg_occupancy,
    count(*) AS trip_count
FROM bus_facts JOIN calendar_days USING (date_key)
WHERE month_num = 8 AND is_weekend = 0
GROUP BY route_name, day_name
