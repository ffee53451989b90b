-- Every non-empty line of every delivered file, with its fields and its file's header.
WITH numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines FROM csv_files)
),
split AS (
    SELECT
        file_id,
        line_no,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM numbered
    WHERE line <> ''
),
headed AS (
    SELECT *, first(fields) OVER in_file AS header_fields, row_number() OVER in_file > 1 AS is_data
    FROM split
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT
    file_id,
    line_no,
    fields,
    [regexp_replace(lower($trim(name)), '[ -]', '_', 'g') FOR name IN header_fields] AS header,
    is_data,
    coalesce(len(fields) <= len(header_fields), false) AS is_good
FROM headed
