WITH lines AS {{csv_lines}},
columns AS (
    SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS place
    FROM (SELECT DISTINCT file_name, header FROM lines)
),
cells AS (
    SELECT c.*, l.fields[c.place] AS cell
    FROM columns c LEFT JOIN lines l ON c.file_name = l.file_name AND l.is_record
)
SELECT
    file_name,
    place AS column_position,
    column_name,
    count(cell) AS row_count,
    count(*) FILTER (cell = '') AS null_count,
    CASE
        WHEN bool_and(regexp_full_match(nullif(cell, ''), '[+-]?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(nullif(cell, ''), {{number_pattern}})) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY 1, 2, 3
