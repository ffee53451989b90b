-- Distinct bus trips, typed but not yet repaired.
SELECT
    row_id,
    bus_id,
    $tidy(t.route) AS route,
    $tidy(t.bus_type) AS bus_type,
    $tidy(t.depot) AS depot,
    $day(t.trip_date) AS trip_date,
    $number(t.capacity) AS capacity,
    $number(t.passengers) AS passengers,
    $number(t.occupancy_rate) AS occupancy_rate,
    $number(t.distance_km) AS distance_km,
    $number(t.fare_per_passenger) AS fare_per_passenger,
    $number(t.revenue) AS revenue,
    $number(t.fuel_consumed_liters) AS fuel_consumed_liters,
    $tidy(t.month_name) AS month_name,
    $tidy(t.day_of_week) AS day_of_week
FROM (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM bus_trips GROUP BY ALL) t
