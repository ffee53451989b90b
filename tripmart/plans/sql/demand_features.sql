-- uses: timeline
SELECT
    transport_mode, row_id, trip_date, route, mode_type, split, passengers, capacity, distance_km,
    coalesce(fare_per_passenger, 5000) AS fare_per_passenger,
    CASE transport_mode WHEN 'Bus' THEN 0 WHEN 'Rail' THEN 1 ELSE 2 END AS transport_mode_encoded,
    year(trip_date)::INT AS year,
    month(trip_date)::INT AS month_num,
    day(trip_date)::INT AS day_num,
    (isodow(trip_date) - 1)::INT AS dow,
    (isodow(trip_date) >= 6)::INT AS is_weekend,
    quarter(trip_date)::INT AS quarter,
    week(trip_date)::INT AS week_of_year,
    (strftime(trip_date, '%m-%d') IN (SELECT month_day FROM holidays))::INT AS is_holiday,
    lag(passengers, 1) OVER on_route AS lag_1,
    lag(passengers, 7) OVER on_route AS lag_7,
    avg(passengers) OVER last_7 AS rolling_mean_7,
    avg(passengers) OVER (on_route ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_mean_14,
    max(passengers) OVER last_7 AS rolling_max_7,
    min(passengers) OVER last_7 AS rolling_min_7,
    stddev_samp(passengers) OVER last_7 AS rolling_std_7,
    avg(passengers) OVER (on_route ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS route_hist_mean,
    avg(passengers) OVER (of_type ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS modetype_hist_mean,
    avg(passengers) OVER (route_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS route_month_mean,
    avg(passengers) OVER (route_type ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS route_modetype_mean,
    dense_rank() OVER (ORDER BY route) - 1 AS route_encoded,
    dense_rank() OVER (ORDER BY mode_type) - 1 AS mode_type_encoded,
    dense_rank() OVER (ORDER BY operator) - 1 AS operator_encoded
FROM timeline
WINDOW
    on_route AS (PARTITION BY transport_mode, route ORDER BY trip_no),
    last_7 AS (PARTITION BY transport_mode, route ORDER BY trip_no ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    of_type AS (PARTITION BY transport_mode, mode_type ORDER BY trip_no),
    route_month AS (PARTITION BY transport_mode, route, month(trip_date) ORDER BY trip_no),
    route_type AS (PARTITION BY transport_mode, route, mode_type ORDER BY trip_no)
