SELECT file_id,
    fields[list_position(headings, 'person name')] AS person_name,
    fields[list_position(headings, 'person id')] AS person_id,
    fields[list_position(headings, 'date')] AS shift_date,
    fields[list_position(headings, 'start')] AS start_time,
    fields[list_position(headings, 'end')] AS end_time
FROM {{ file_rows }} JOIN {{ file_headers }} USING (file_id)
WHERE usable AND position > 1
