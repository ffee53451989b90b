-- uses: timeline
WITH training AS (SELECT passengers FROM timeline WHERE split = 'train')
SELECT
    low_threshold,
    high_threshold,
    (SELECT count(*) FROM training WHERE passengers < low_threshold) AS low_trips,
    (SELECT count(*) FROM training WHERE passengers BETWEEN low_threshold AND high_threshold) AS medium_trips,
    (SELECT count(*) FROM training WHERE passengers > high_threshold) AS high_trips
FROM (
    SELECT
        coalesce(round(quantile_cont(passengers, 0.33), 10), 30) AS low_threshold,
        coalesce(round(quantile_cont(passengers, 0.66), 10), 50) AS high_threshold
    FROM training
)
