-- Unified trips with their date, position in time and split.
-- uses: unified_trips
WITH dated AS (
    SELECT * REPLACE (
        CASE transport_mode
            WHEN 'Rail' THEN DATE '2019-01-01' + (((1355 * row_id::HUGEINT + 42) % 2192 + 2192) % 2192)::INT
            ELSE trip_date
        END AS trip_date
    )
    FROM unified_trips
)
SELECT
    * EXCLUDE (n, held_out),
    CASE WHEN trip_no > n - held_out THEN 'test' WHEN trip_no > n - 2 * held_out THEN 'val' ELSE 'train' END AS split
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY trip_date, transport_mode, row_id) AS trip_no,
        count(*) OVER () AS n,
        greatest(15 * count(*) OVER () // 100, 1) AS held_out
    FROM dated
    WHERE trip_date IS NOT NULL
)
