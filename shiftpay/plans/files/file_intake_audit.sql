WITH line_counts AS (
    SELECT file_id, count(*) AS data_lines FROM {{ read_timesheet }} GROUP BY ALL
), contents AS (
    SELECT file_id, count(*) AS shifts, count(DISTINCT (person_id, person_name)) AS persons,
        min(work_date) AS first_date, max(work_date) AS last_date
    FROM {{ file_shifts }}
    GROUP BY ALL
), copies AS (
    SELECT later.file_id, min(earlier.file_id) AS copy_of
    FROM timesheet_files later
    JOIN timesheet_files earlier
        ON earlier.content = later.content AND earlier.file_id < later.file_id
    GROUP BY ALL
)
SELECT file_id,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(data_lines, 0) AS data_lines,
    coalesce(data_lines, 0) - coalesce(shifts, 0) AS unreadable_lines,
    coalesce(persons, 0) AS persons,
    first_date, last_date, copy_of
FROM {{ file_headers }}
LEFT JOIN line_counts USING (file_id)
LEFT JOIN contents USING (file_id)
LEFT JOIN copies USING (file_id)
