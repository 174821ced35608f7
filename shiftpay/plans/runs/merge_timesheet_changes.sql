SELECT entry_id, person_name, person_id, shift_date, start_time, end_time, site_id, change_id
FROM (
    SELECT *, 'upsert' AS change_kind FROM timesheet
    UNION ALL BY NAME
    SELECT * FROM timesheet_changes WHERE change_kind IN ('upsert', 'delete')
)
QUALIFY change_kind = 'upsert' AND 1 = row_number() OVER (
    PARTITION BY entry_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
