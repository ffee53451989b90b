-- Distinct schedules, typed but not yet repaired.
-- uses: rail_distinct
SELECT
    row_id,
    train_no,
    $tidy(t.train_name) AS train_name,
    $tidy(t.source_station) AS source_station,
    $tidy(t.destination_station) AS destination_station,
    $number(t.distance_km) AS distance_km,
    $number(t.passengers) AS passengers,
    60 * departure[1] + departure[2] AS dep_minutes,
    60 * arrival[1] + arrival[2] AS arr_minutes
FROM (
    SELECT
        *,
        [TRY_CAST(regexp_extract($trim(p), '^\d{1,4}$') AS INT) FOR p IN string_split(departure_time, ':')] AS departure,
        [TRY_CAST(regexp_extract($trim(p), '^\d{1,4}$') AS INT) FOR p IN string_split(arrival_time, ':')] AS arrival
    FROM rail_distinct
) t
