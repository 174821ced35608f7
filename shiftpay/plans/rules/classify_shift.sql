SELECT entry_id, day_start, day_end, next_day_start, next_day_end, shift_case
FROM {{ timesheet_bands }}
