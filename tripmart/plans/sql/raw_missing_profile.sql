WITH cells AS (
    SELECT 'bus_trips' AS table_name, column_name, value
    FROM bus_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'rail_schedules', column_name, value
    FROM rail_schedules UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'flights', column_name, value
    FROM flights UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
),
all_columns AS (
    SELECT 'bus_trips' AS table_name, column_name FROM (DESCRIBE bus_trips)
    UNION ALL SELECT 'rail_schedules', column_name FROM (DESCRIBE rail_schedules)
    UNION ALL SELECT 'flights', column_name FROM (DESCRIBE flights)
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS total_rows,
    count(cells.table_name) - count(value) AS null_count,
    count(*) FILTER ($trim(value) = '') AS blank_count,
    count(DISTINCT value) AS distinct_count
FROM all_columns LEFT JOIN cells USING (table_name, column_name)
WHERE column_name <> 'row_id'
GROUP BY table_name, column_name
