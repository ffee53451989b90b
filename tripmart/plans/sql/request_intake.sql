SELECT
    request_id,
    CASE
        WHEN r.transport_mode IS NULL OR lower($trim(r.transport_mode)) IN ('bus', 'buses') THEN 'Bus'
        WHEN lower($trim(r.transport_mode)) IN ('rail', 'railway', 'railways', 'train') THEN 'Rail'
        ELSE 'Air'
    END AS transport_mode,
    $tidy(r.route) AS route,
    $tidy(r.service_type) AS service_type,
    $tidy(r.depot) AS depot,
    CASE WHEN r.trip_date IS NULL THEN DATE '2025-06-15' ELSE coalesce(asked_day, requested_at::DATE) END AS trip_date,
    r.trip_date IS NOT NULL AND asked_day IS NULL AS bad_date,
    CASE WHEN isfinite(r.distance_km) THEN r.distance_km ELSE 326 END AS distance_km,
    CASE WHEN isfinite(r.fare_per_passenger) THEN r.fare_per_passenger ELSE 450 END AS fare_per_passenger,
    coalesce(r.capacity, 49) AS capacity,
    (coalesce(r.is_holiday, 0) <> 0)::INT AS is_holiday,
    CASE WHEN r.vehicle_capacity > 0 THEN r.vehicle_capacity ELSE 50 END AS vehicle_capacity
FROM (SELECT DISTINCT ON (request_id) *, $day(trip_date) AS asked_day FROM trip_requests) r
