-- Dated bus trips with gaps filled and negative passengers raised, before the cap.
-- uses: bus_parsed
SELECT * REPLACE (
    coalesce(capacity, median(capacity) OVER (), 0) AS capacity,
    greatest(coalesce(passengers, median(passengers) OVER (), 0), 0) AS passengers,
    coalesce(occupancy_rate, median(occupancy_rate) OVER (), 0) AS occupancy_rate,
    coalesce(distance_km, median(distance_km) OVER (), 0) AS distance_km,
    coalesce(fare_per_passenger, median(fare_per_passenger) OVER (), 0) AS fare_per_passenger,
    coalesce(revenue, median(revenue) OVER (), 0) AS revenue,
    coalesce(fuel_consumed_liters, median(fuel_consumed_liters) OVER (), 0) AS fuel_consumed_liters
)
FROM bus_parsed
WHERE trip_date IS NOT NULL
