-- Distinct flights, typed but not yet repaired.
SELECT
    row_id,
    $tidy(t.airline) AS airline,
    $day(t.date_of_journey) AS date_of_journey,
    $tidy(t.source_city) AS source_city,
    $tidy(t.destination_city) AS destination_city,
    $tidy(t.additional_info) AS additional_info,
    CASE
        WHEN regexp_full_match(span, '\d{1,4} *h') THEN 60 * span_numbers[1]::DOUBLE
        WHEN regexp_full_match(span, '\d{1,4} *h *\d{1,4}( *min)?')
            THEN 60 * span_numbers[1]::DOUBLE + span_numbers[2]::DOUBLE
        WHEN regexp_full_match(span, '\d{1,4} *min') THEN span_numbers[1]::DOUBLE
        WHEN span IS NULL OR NOT regexp_matches(span, 'h|min') THEN 0
    END AS duration_minutes,
    CASE
        WHEN stops NOT LIKE '%non%' AND regexp_full_match(split_part(stops, ' ', 1), '\d{1,4}')
            THEN split_part(stops, ' ', 1)::INT
        ELSE 0
    END AS num_stops,
    $number(t.price) AS price,
    $number(t.passengers) AS passengers,
    $trim(t.dep_time) AS dep_time,
    $trim(t.arrival_time) AS arrival_time
FROM (
    SELECT
        *,
        lower($trim(duration)) AS span,
        regexp_extract_all(duration, '\d+') AS span_numbers,
        lower($trim(total_stops)) AS stops
    FROM (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM flights GROUP BY ALL)
) t
