-- uses: bus_clean
SELECT dimension, group_label, count(*) AS trips, avg(passengers) AS avg_passengers
FROM (
    SELECT
        passengers,
        unnest(['route', 'dow', 'day_type']) AS dimension,
        unnest([route, (isodow(trip_date) - 1)::TEXT, if(isodow(trip_date) >= 6, 'Weekend', 'Weekday')]) AS group_label
    FROM bus_clean
)
GROUP BY dimension, group_label
