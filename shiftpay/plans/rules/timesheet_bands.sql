-- The marks, case and bands of each shift of the timesheet table.
WITH governed_shifts AS (SELECT * FROM {{ timesheet_shifts }} LEFT JOIN {{ standard_terms }} ON true)
SELECT * FROM {{ bands_by_case }}
