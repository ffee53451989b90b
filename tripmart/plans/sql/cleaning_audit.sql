-- uses: bus_parsed, bus_filled, bus_passenger_limit, rail_parsed, flights_parsed, flight_price_limits
SELECT
    'bus' AS source_dataset,
    (SELECT count(*) FROM bus_trips) AS raw_rows,
    (SELECT count(*) FROM bus_trips) - (SELECT count(*) FROM bus_parsed) AS repeats_removed,
    (SELECT count(*) FROM bus_parsed) - count(*) AS bad_dates,
    count(*) - count(passengers) AS passengers_filled,
    count(*) FILTER (filled < 0) AS passengers_raised,
    (SELECT count(*) FROM bus_filled WHERE passengers > (SELECT upper_limit FROM bus_passenger_limit)) AS values_capped,
    coalesce(median(passengers), 0) AS passenger_median,
    NULL::DOUBLE AS lower_limit,
    (SELECT upper_limit FROM bus_passenger_limit) AS upper_limit
FROM (SELECT *, coalesce(passengers, median(passengers) OVER ()) AS filled FROM bus_parsed WHERE trip_date IS NOT NULL)
UNION ALL
SELECT
    'railways',
    (SELECT count(*) FROM rail_schedules),
    (SELECT count(*) FROM rail_schedules) - count(*),
    0,
    count(*) - count(passengers),
    count(*) FILTER (filled < 0),
    0,
    coalesce(median(passengers), 0),
    NULL,
    NULL
FROM (SELECT *, coalesce(passengers, median(passengers) OVER ()) AS filled FROM rail_parsed)
UNION ALL
SELECT
    'flights',
    (SELECT count(*) FROM flights),
    (SELECT count(*) FROM flights) - count(*),
    count(*) - count(date_of_journey),
    count(*) - count(passengers),
    count(*) FILTER (filled < 0),
    count(*) FILTER (
        price < (SELECT lower_limit FROM flight_price_limits) OR price > (SELECT upper_limit FROM flight_price_limits)
    ),
    coalesce(median(passengers), 0),
    (SELECT lower_limit FROM flight_price_limits),
    (SELECT upper_limit FROM flight_price_limits)
FROM (SELECT *, coalesce(passengers, median(passengers) OVER ()) AS filled FROM flights_parsed)
