SELECT person_id, person_name, work_date, ot25_q, ot50_q, ot100_q FROM {{ timesheet_days }}
