-- uses: flights_parsed
SELECT q[1] - 3 * (q[2] - q[1]) AS lower_limit, q[2] + 3 * (q[2] - q[1]) AS upper_limit
FROM (SELECT quantile_cont(price, [0.25, 0.75]) AS q FROM flights_parsed)
