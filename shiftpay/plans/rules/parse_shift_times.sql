SELECT entry_id, person_id, person_name, work_date, start_ts, end_ts, minutes // 15 AS shift_q
FROM {{ timesheet_shifts }}
