SELECT entry_id, person_id, person_name, work_date, evening_before_q, day_q, evening_after_q
FROM {{ timesheet_bands }}
