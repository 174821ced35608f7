SELECT person_id, person_name, work_date, normal_pay, evening_pay, overtime_pay, total_pay
FROM {{ timesheet_days }}
