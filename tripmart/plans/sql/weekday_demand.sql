-- uses: bus_facts, calendar_days
SELECT
    day_of_week,
    day_name,
    avg(passenger_count) AS avg_passengers,
    sum(passenger_count)::BIGINT AS total_passengers,
    count(*) AS trip_count
FROM bus_facts JOIN calendar_days USING (date_key)
GROUP BY day_of_week, day_name
