-- uses: demand_features
WITH training AS (SELECT * FROM demand_features WHERE split = 'train'),
with_typical AS (
    SELECT demand_features.*, coalesce(route_median, (SELECT median(passengers) FROM training), 0) AS typical
    FROM demand_features
    LEFT JOIN (SELECT transport_mode, route, median(passengers) AS route_median FROM training GROUP BY ALL)
    USING (transport_mode, route)
)
SELECT
    * EXCLUDE (typical) REPLACE (
        coalesce(lag_1, typical) AS lag_1,
        coalesce(lag_7, typical) AS lag_7,
        coalesce(rolling_mean_7, typical) AS rolling_mean_7,
        coalesce(rolling_mean_14, typical) AS rolling_mean_14,
        coalesce(rolling_max_7, typical) AS rolling_max_7,
        coalesce(rolling_min_7, typical) AS rolling_min_7,
        coalesce(rolling_std_7, (SELECT stddev_samp(passengers) FROM training), 0) AS rolling_std_7,
        coalesce(route_hist_mean, typical) AS route_hist_mean,
        coalesce(modetype_hist_mean, typical) AS modetype_hist_mean,
        coalesce(route_month_mean, typical) AS route_month_mean,
        coalesce(route_modetype_mean, typical) AS route_modetype_mean
    ),
    (11 - list_count([
        lag_1, lag_7, rolling_mean_7, rolling_mean_14, rolling_max_7, rolling_min_7, rolling_std_7,
        route_hist_mean, modetype_hist_mean, route_month_mean, route_modetype_mean
    ]))::INT AS filled_cells
FROM with_typical
