-- uses: request_intake, timeline, route_history, category_codes
SELECT
    request_id,
    capacity::DOUBLE AS capacity,
    distance_km,
    fare_per_passenger,
    CASE transport_mode WHEN 'Bus' THEN 0 WHEN 'Rail' THEN 1 ELSE 2 END AS transport_mode_encoded,
    year(trip_date)::INT AS year,
    month_num::INT AS month_num,
    day(trip_date)::INT AS day_num,
    (isodow(trip_date) - 1)::INT AS dow,
    (isodow(trip_date) >= 6)::INT AS is_weekend,
    quarter(trip_date)::INT AS quarter,
    week(trip_date)::INT AS week_of_year,
    is_holiday,
    coalesce(lag_1, typical) AS lag_1,
    coalesce(lag_7, typical) AS lag_7,
    coalesce(rolling_mean_7, typical) AS rolling_mean_7,
    coalesce(rolling_mean_14, typical) AS rolling_mean_14,
    coalesce(rolling_max_7, typical) AS rolling_max_7,
    coalesce(rolling_min_7, typical) AS rolling_min_7,
    coalesce(rolling_std_7, (SELECT stddev_samp(passengers) FROM timeline), 0) AS rolling_std_7,
    coalesce(route_mean, typical) AS route_hist_mean,
    coalesce(type_mean, typical) AS modetype_hist_mean,
    coalesce(month_mean, route_mean, typical) AS route_month_mean,
    coalesce(route_type_mean, route_mean, typical) AS route_modetype_mean,
    coalesce((SELECT code FROM category_codes WHERE column_name = 'route' AND category = route), 0) AS route_encoded,
    coalesce((SELECT code FROM category_codes WHERE column_name = 'mode_type' AND category = service_type), 0)
        AS mode_type_encoded,
    coalesce((SELECT code FROM category_codes WHERE column_name = 'operator' AND category = depot), 0) AS operator_encoded
FROM (
    SELECT *, month(trip_date) AS month_num, coalesce((SELECT median(passengers) FROM timeline), 0) AS typical
    FROM request_intake
)
LEFT JOIN route_history USING (transport_mode, route)
LEFT JOIN (
    SELECT transport_mode, mode_type AS service_type, avg(passengers) AS type_mean FROM timeline GROUP BY ALL
) USING (transport_mode, service_type)
LEFT JOIN (
    SELECT transport_mode, route, month(trip_date) AS month_num, avg(passengers) AS month_mean FROM timeline GROUP BY ALL
) USING (transport_mode, route, month_num)
LEFT JOIN (
    SELECT transport_mode, route, mode_type AS service_type, avg(passengers) AS route_type_mean FROM timeline GROUP BY ALL
) USING (transport_mode, route, service_type)
