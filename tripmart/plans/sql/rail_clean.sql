-- uses: rail_parsed
SELECT *, dense_rank() OVER (ORDER BY train_type) - 1 AS train_type_encoded
FROM (
    SELECT
        * REPLACE (
            coalesce(distance_km, median(distance_km) OVER (), 500) AS distance_km,
            trunc(greatest(coalesce(passengers, median(passengers) OVER (), 0), 0))::BIGINT AS passengers
        ),
        arr_minutes - dep_minutes + CASE WHEN arr_minutes < dep_minutes THEN 1440 ELSE 0 END AS duration_minutes,
        CASE
            WHEN upper(train_name) LIKE '%RAJDHANI%' THEN 'Rajdhani'
            WHEN upper(train_name) LIKE '%SHATABDI%' THEN 'Shatabdi'
            WHEN upper(train_name) LIKE '%DURONTO%' THEN 'Duronto'
            WHEN upper(train_name) LIKE '%GARIB RATH%' THEN 'Garib_Rath'
            WHEN regexp_matches(upper(train_name), 'SUPERFAST|SF ') THEN 'Superfast'
            WHEN upper(train_name) LIKE '%INTERCITY%' THEN 'Intercity'
            WHEN regexp_matches(upper(train_name), 'PASS|EMU|DMU') THEN 'Local'
            ELSE 'Express'
        END AS train_type
    FROM rail_parsed
)
