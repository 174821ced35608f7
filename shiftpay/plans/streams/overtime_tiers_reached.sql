-- The alerts that are due. The total that each one saw lies above `floor_q`, up to `total_q`.
SELECT *
FROM (
    SELECT person_id, person_name, work_date,
        unnest([1, 2, 3]) AS tier, unnest([32, 40, 48]) AS floor_q, total_q
    FROM {{ timesheet_days }}
)
WHERE total_q > floor_q
