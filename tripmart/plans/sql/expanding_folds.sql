-- uses: timeline
SELECT
    fold_no,
    count(*) FILTER (fits) AS fit_rows,
    count(*) FILTER (NOT fits) AS check_rows,
    max(trip_date) FILTER (fits) AS fit_last_date,
    min(trip_date) FILTER (NOT fits) AS check_first_date,
    max(trip_date) FILTER (NOT fits) AS check_last_date,
    avg(passengers) FILTER (fits) AS fit_mean,
    avg(passengers) FILTER (NOT fits) AS check_mean
FROM (
    SELECT *, trip_no <= n - (4 - fold_no) * (n // 4) AS fits
    FROM (SELECT *, unnest([1, 2, 3]) AS fold_no FROM (SELECT *, count(*) OVER () AS n FROM timeline WHERE split <> 'test'))
    WHERE n >= 4 AND trip_no <= n - (3 - fold_no) * (n // 4)
)
GROUP BY fold_no
