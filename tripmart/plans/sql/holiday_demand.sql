-- uses: bus_facts, dim_date
SELECT
    is_holiday,
    CASE is_holiday WHEN 1 THEN 'Holiday' ELSE 'Normal Day' END AS day_type,
    avg(passenger_count) AS avg_passengers,
    count(*) AS trip_count
FROM bus_facts JOIN dim_date USING (date_key)
GROUP BY is_holiday
