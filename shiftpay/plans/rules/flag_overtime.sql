SELECT person_id, person_name, work_date, total_q, is_overtime, overtime_q
FROM {{ timesheet_days }}
