-- uses: bus_clean
SELECT route, count(*) AS trips, avg(passengers) AS avg_passengers
FROM bus_clean
WHERE bus_type ILIKE '%berth%'
GROUP BY route
