-- uses: csv_data_lines
SELECT
    file_id,
    dataset,
    file_name,
    folder IN ('raw', 'datasets') AND row_number() OVER uploads = 1 AS is_chosen,
    header_names,
    coalesce(good_lines, 0) AS good_lines,
    coalesce(bad_lines, 0) AS bad_lines
FROM csv_files
LEFT JOIN (
    SELECT
        file_id,
        array_to_string(any_value(header), ',') AS header_names,
        count(*) FILTER (is_data AND is_good) AS good_lines,
        count(*) FILTER (is_data AND NOT is_good) AS bad_lines
    FROM csv_data_lines
    GROUP BY file_id
) USING (file_id)
WINDOW uploads AS (PARTITION BY dataset, file_name ORDER BY folder = 'raw' DESC, folder = 'datasets' DESC, file_id DESC)
