-- uses: corridor_leaderboard
SELECT
    views.scope,
    views.transport_mode,
    count(route) AS corridors,
    coalesce(sum(recommended_fleet), 0)::BIGINT AS total_fleet,
    coalesce(avg(avg_passengers), 0) AS avg_passengers,
    coalesce(avg(avg_occupancy), 0) AS avg_occupancy,
    coalesce(avg(avg_fare), 0) AS avg_fare
FROM (
    SELECT scope, unnest(['Bus', 'Rail', 'Air', 'All']) AS transport_mode
    FROM unnest(['national', 'regional']) AS scopes (scope)
) views
LEFT JOIN corridor_leaderboard corridor
    ON (scope = 'national' OR is_regional) AND views.transport_mode IN ('All', corridor.transport_mode)
GROUP BY views.scope, views.transport_mode
