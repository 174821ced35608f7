SELECT person_id, person_name, work_date, total_q, is_overtime, overtime_q,
    normal_q, evening_q, ot25_q, ot50_q, ot100_q
FROM {{ timesheet_days }}
