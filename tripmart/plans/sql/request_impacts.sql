-- uses: request_intake, route_history, timeline
SELECT request_id, factor, impact, if(is_positive, 'positive', 'negative') AS direction
FROM (
    SELECT
        request_id,
        unnest([
            'Route Baseline', 'Vehicle Capacity', '7-Day Trend (Rolling Mean)',
            'Fare Level', 'Weekend / Holiday Factor', 'Route Distance'
        ]) AS factor,
        unnest([
            0.4 * typical, 0.25 * capacity, 0.3 * (trend - typical),
            -fare_per_passenger / 100, if(day_off, 8.5, -3.2), 0.02 * distance_km
        ]) AS impact,
        unnest([true, true, trend >= typical, false, day_off, true]) AS is_positive
    FROM (
        SELECT
            request_intake.*,
            coalesce(route_median, (SELECT median(passengers) FROM timeline), 0) AS typical,
            coalesce(rolling_mean_7, (SELECT median(passengers) FROM timeline), 0) AS trend,
            is_holiday = 1 OR isodow(trip_date) >= 6 AS day_off
        FROM request_intake LEFT JOIN route_history USING (transport_mode, route)
    )
)
