-- uses: timeline
SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code, count(*) AS trips
FROM timeline UNPIVOT (category FOR column_name IN (route, mode_type, operator))
GROUP BY column_name, category
