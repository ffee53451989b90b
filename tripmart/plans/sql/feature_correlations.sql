-- uses: bus_clean, bus_features
WITH cells AS (
    SELECT row_id, feature, value
    FROM (
        SELECT row_id, bus_clean.passengers, capacity, distance_km, fare_per_passenger, lag_1, lag_7, rolling_mean_7
        FROM bus_clean JOIN bus_features USING (row_id)
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
),
measured AS (
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        count(*) AS pair_count,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b USING (row_id)
    GROUP BY ALL
),
variables AS (
    SELECT ['passengers', 'capacity', 'distance_km', 'fare_per_passenger', 'lag_1', 'lag_7', 'rolling_mean_7'] AS names
)
SELECT feature_a, feature_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT feature_a, unnest(names) AS feature_b FROM (SELECT unnest(names) AS feature_a, names FROM variables))
LEFT JOIN measured USING (feature_a, feature_b)
