WITH entries AS (SELECT * FROM timesheet)
SELECT entry_id, person_name, person_id, shift_date, start_time, end_time, reason
FROM {{ checked_entries }}
WHERE reason IS NOT NULL
