-- The non-blank lines of each file as lists of values. Position 1 is the header.
WITH lines AS (
    SELECT file_id, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_number
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$') AS all_lines
        FROM timesheet_files
    )
)
SELECT file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line_number) AS position,
    [
        nullif(trim(
            if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field),
            ' '
        ), '')
        FOR field IN regexp_extract_all(line || ',', ' *("(?:[^"]|"")*"|[^,]*?) *,', 1)
    ] AS fields
FROM lines
WHERE trim(line, ' ') <> ''
