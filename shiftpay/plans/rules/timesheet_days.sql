-- The priced person-days of the timesheet table.
WITH shifts AS (SELECT *, 0 AS pay_run FROM {{ timesheet_shifts }})
SELECT * FROM {{ standard_days }}
