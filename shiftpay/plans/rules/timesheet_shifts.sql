-- The shifts of the timesheet table.
WITH entries AS (SELECT * FROM timesheet)
SELECT * FROM {{ entry_shifts }}
