-- The priced person-days of the timesheet with all changes merged in.
WITH entries AS {{ merge_timesheet_changes }},
shifts AS (SELECT *, 0 AS pay_run FROM {{ entry_shifts }})
SELECT * FROM {{ standard_days }}
