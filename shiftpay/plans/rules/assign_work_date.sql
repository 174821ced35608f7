SELECT entry_id, work_date, pay_month FROM {{ timesheet_shifts }}
