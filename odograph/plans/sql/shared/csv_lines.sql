-- Each line with its file's header, and with its fields if it has the header's shape.
WITH split AS (
    SELECT *, CASE
        WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ]
    END AS parts
    FROM telemetry_csv
)
SELECT
    file_name,
    line_no,
    line_no > min(line_no) OVER file AND line_text != '' AS is_record,
    arg_min_null(parts, line_no) OVER file AS header,
    CASE WHEN len(parts) = len(header) THEN parts END AS fields
FROM split
WINDOW file AS (PARTITION BY file_name)
