-- uses: trip_facts
SELECT
    row_number() OVER (ORDER BY route_name) AS route_key,
    route_name,
    CASE WHEN hyphen = 0 THEN route_name ELSE $trim(route_name[:hyphen - 1]) END AS source_city,
    CASE WHEN hyphen > 0 THEN $trim(route_name[hyphen + 1:]) END AS destination_city
FROM (SELECT DISTINCT route_name, strpos(route_name, '-') AS hyphen FROM trip_facts)
