SELECT entry_id, start_ts, end_ts, end_clock <= start_clock AS ends_next_day
FROM {{ timesheet_shifts }}
