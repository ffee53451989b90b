-- uses: dim_date, dim_route, dim_transport_mode, dim_location, fact_transport
WITH checks (table_name, check_name, checked_rows, violations) AS (
    SELECT 'dim_date', 'duplicate_key', count(*), count(*) FILTER (greatest(same_key, same_name) > 1)
    FROM (
        SELECT count(*) OVER (PARTITION BY date_key) AS same_key, count(*) OVER (PARTITION BY full_date) AS same_name
        FROM dim_date
    )
    UNION ALL SELECT 'dim_route', 'duplicate_key', count(*), count(*) FILTER (greatest(same_key, same_name) > 1)
    FROM (
        SELECT count(*) OVER (PARTITION BY route_key) AS same_key, count(*) OVER (PARTITION BY route_name) AS same_name
        FROM dim_route
    )
    UNION ALL SELECT 'dim_transport_mode', 'duplicate_key', count(*), count(*) FILTER (greatest(same_key, same_name) > 1)
    FROM (
        SELECT
            count(*) OVER (PARTITION BY mode_key) AS same_key,
            count(*) OVER (PARTITION BY mode_name, sub_type, operator) AS same_name
        FROM dim_transport_mode
    )
    UNION ALL SELECT 'dim_location', 'duplicate_key', count(*), count(*) FILTER (greatest(same_key, same_name) > 1)
    FROM (
        SELECT
            count(*) OVER (PARTITION BY location_key) AS same_key,
            count(*) OVER (PARTITION BY location_name, location_type) AS same_name
        FROM dim_location
    )
    UNION ALL SELECT 'fact_transport', 'duplicate_key', count(*), count(*) FILTER (same_key > 1)
    FROM (SELECT count(*) OVER (PARTITION BY fact_id) AS same_key FROM fact_transport)
    UNION ALL SELECT 'dim_route', 'name_too_long', count(*), count(*) FILTER (length(route_name) > 200)
    FROM dim_route
    UNION ALL SELECT 'dim_location', 'name_too_long', count(*), count(*) FILTER (length(location_name) > 200)
    FROM dim_location
    UNION ALL SELECT 'fact_transport', 'null_key', count(*), count(*) - count(date_key + route_key + mode_key + location_key)
    FROM fact_transport
    UNION ALL SELECT 'fact_transport', 'orphan_date', count(*), count(f.date_key) - count(d.date_key)
    FROM fact_transport f LEFT JOIN dim_date d USING (date_key)
    UNION ALL SELECT 'fact_transport', 'orphan_route', count(*), count(f.route_key) - count(d.route_key)
    FROM fact_transport f LEFT JOIN dim_route d USING (route_key)
    UNION ALL SELECT 'fact_transport', 'orphan_mode', count(*), count(f.mode_key) - count(d.mode_key)
    FROM fact_transport f LEFT JOIN dim_transport_mode d USING (mode_key)
    UNION ALL SELECT 'fact_transport', 'orphan_location', count(*), count(f.location_key) - count(d.location_key)
    FROM fact_transport f LEFT JOIN dim_location d USING (location_key)
)
SELECT *, violations = 0 AS passed FROM checks
