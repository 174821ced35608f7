SELECT * FROM {{ payroll_report }}
ORDER BY person_id NULLS FIRST, person_name NULLS FIRST
