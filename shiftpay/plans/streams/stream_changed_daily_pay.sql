SELECT person_id, person_name, work_date, shifts, normal_pay, evening_pay, overtime_pay, total_pay
FROM {{ corrected_days }}
