-- uses: flights_parsed
SELECT
    row_id,
    CASE WHEN departure[1] < 24 AND departure[2] < 60 THEN 60 * departure[1] + departure[2] END AS dep_minutes,
    CASE WHEN arrival[1] < 24 AND arrival[2] < 60 THEN 60 * arrival[1] + arrival[2] END AS arr_minutes,
    year(date_of_journey)::INT AS year,
    month(date_of_journey)::INT AS month_num,
    day(date_of_journey)::INT AS day_num,
    quarter(date_of_journey)::INT AS quarter,
    (isodow(date_of_journey) - 1)::INT AS dow,
    coalesce(isodow(date_of_journey) >= 6, false)::INT AS is_weekend,
    coalesce(tier, 2) AS airline_tier,
    route_pair,
    dense_rank() OVER (ORDER BY airline) - 1 AS airline_encoded,
    dense_rank() OVER (ORDER BY route_pair) - 1 AS route_encoded
FROM (
    SELECT
        *,
        source_city || '-' || destination_city AS route_pair,
        CASE WHEN regexp_full_match(dep_time, '\d\d?:\d\d?') THEN string_split(dep_time, ':')::INT[] END AS departure,
        CASE WHEN regexp_full_match(arrival_time, '\d\d?:\d\d?') THEN string_split(arrival_time, ':')::INT[] END AS arrival
    FROM flights_parsed
)
LEFT JOIN airline_tiers USING (airline)
