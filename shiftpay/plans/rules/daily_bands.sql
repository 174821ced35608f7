SELECT person_id, person_name, work_date, shifts, evening_before_q, day_q, evening_after_q
FROM {{ timesheet_days }}
