-- uses: bus_csv_ingest
WITH known AS (
    SELECT content, min(row_id) AS matched_row_id
    FROM (SELECT row_id, [*COLUMNS(* EXCLUDE (row_id))] AS content FROM bus_trips)
    GROUP BY content
),
judged AS (
    SELECT
        file_id,
        line_no,
        CASE
            WHEN matched_row_id IS NOT NULL THEN 'present'
            WHEN row_number() OVER (PARTITION BY delivered.content ORDER BY file_id, line_no) = 1 THEN 'inserted'
            ELSE 'repeat'
        END AS outcome,
        matched_row_id
    FROM (SELECT file_id, line_no, [*COLUMNS(* EXCLUDE (file_id, line_no))] AS content FROM bus_csv_ingest) delivered
    LEFT JOIN known ON delivered.content IS NOT DISTINCT FROM known.content
)
SELECT *, (SELECT count(*) FROM known) + (SELECT count(*) FROM judged WHERE outcome = 'inserted') AS stored_rows
FROM judged
