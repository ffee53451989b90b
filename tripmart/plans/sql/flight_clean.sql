-- uses: flights_parsed, flight_price_limits
SELECT * EXCLUDE (dep_time, arrival_time) REPLACE (
    coalesce(duration_minutes, median(duration_minutes) OVER (), 60) AS duration_minutes,
    CASE WHEN price IS NOT NULL THEN
        least(greatest(price, (SELECT lower_limit FROM flight_price_limits)), (SELECT upper_limit FROM flight_price_limits))
    END AS price,
    trunc(greatest(coalesce(passengers, median(passengers) OVER (), 0), 0))::BIGINT AS passengers
)
FROM flights_parsed
