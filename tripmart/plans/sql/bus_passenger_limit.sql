-- uses: bus_filled
SELECT q[2] + 3 * (q[2] - q[1]) AS upper_limit
FROM (SELECT quantile_cont(passengers, [0.25, 0.75]) AS q FROM bus_filled)
