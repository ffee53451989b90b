-- uses: bus_facts, calendar_days
SELECT
    grain,
    period_label,
    CASE WHEN grain IN ('day', 'month') THEN min(month_name) END AS month_name,
    CASE WHEN grain = 'day' THEN min(day_name) END AS day_name,
    count(*) AS total_trips,
    sum(passenger_count)::BIGINT AS total_passengers,
    avg(passenger_count) AS avg_passengers,
    sum(revenue) AS total_revenue,
    avg(occupancy_rate) AS avg_occupancy,
    sum(distance_km) AS total_km
FROM (
    SELECT
        *,
        unnest(['day', 'month', 'quarter', 'year']) AS grain,
        unnest([full_date::TEXT, strftime(full_date, '%Y-%m'), year || '-Q' || quarter, year::TEXT]) AS period_label
    FROM bus_facts JOIN calendar_days USING (date_key)
)
GROUP BY grain, period_label
