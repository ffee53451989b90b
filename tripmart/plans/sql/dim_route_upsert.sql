-- uses: dim_route, bus_csv_ingest, rail_csv_ingest, flight_csv_ingest
WITH delivered AS (
    SELECT route_name, strpos(route_name, '-') AS hyphen, count(*) AS delivered_rows
    FROM (
        SELECT $tidy(route) AS route_name FROM bus_csv_ingest WHERE $day(trip_date) IS NOT NULL
        UNION ALL
        SELECT $tidy(source_station) || '-' || $tidy(destination_station) FROM rail_csv_ingest
        UNION ALL
        SELECT $tidy(source_city) || '-' || $tidy(destination_city) FROM flight_csv_ingest
    )
    GROUP BY route_name
)
SELECT dim_route.*, false AS is_new, coalesce(delivered_rows, 0) AS delivered_rows
FROM dim_route LEFT JOIN delivered USING (route_name)
UNION ALL
SELECT
    (SELECT count(*) FROM dim_route) + row_number() OVER (ORDER BY route_name),
    route_name,
    CASE WHEN hyphen = 0 THEN route_name ELSE $trim(route_name[:hyphen - 1]) END,
    CASE WHEN hyphen > 0 THEN $trim(route_name[hyphen + 1:]) END,
    true,
    delivered_rows
FROM delivered ANTI JOIN dim_route USING (route_name)
