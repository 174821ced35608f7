-- The shifts in all delivered files.
WITH entries AS {{ read_timesheet }}
SELECT * FROM {{ entry_shifts }}
