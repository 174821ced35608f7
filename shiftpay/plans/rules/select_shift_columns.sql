SELECT entry_id,
    nullif(trim(person_name, ' '), '') AS person_name,
    nullif(trim(person_id, ' '), '') AS person_id,
    nullif(trim(shift_date, ' '), '') AS shift_date,
    nullif(trim(start_time, ' '), '') AS start_time,
    nullif(trim(end_time, ' '), '') AS end_time
FROM timesheet
