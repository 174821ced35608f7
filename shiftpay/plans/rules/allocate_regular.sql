SELECT person_id, person_name, work_date, normal_q, evening_q FROM {{ timesheet_days }}
