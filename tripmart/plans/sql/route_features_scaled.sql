-- uses: route_features
SELECT
    transport_mode,
    route,
    coalesce(
        (COLUMNS('^(avg|max|min|std|trip)_.*') - avg(COLUMNS('^(avg|max|min|std|trip)_.*')) OVER ())
            / nullif(stddev_pop(COLUMNS('^(avg|max|min|std|trip)_.*')) OVER (), 0),
        0
    ) AS "z_\0"
FROM route_features
