-- Each file's headings in lower case, and the required ones that it lacks.
SELECT f.file_id, file_name, site_id, received_at,
    [
        translate(coalesce(heading, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR heading IN coalesce(fields, [])
    ] AS headings,
    [
        required FOR required IN ['Person Name', 'Person ID', 'Date', 'Start', 'End']
        IF NOT list_contains(headings, lower(required))
    ] AS missing,
    len(missing) = 0 AS usable
FROM timesheet_files f
LEFT JOIN {{ file_rows }} r ON r.file_id = f.file_id AND position = 1
