WITH arrivals AS (
    SELECT person_id, person_name, work_date,
        min(load_month) AS first_load, max(load_month) AS last_load,
        count(DISTINCT load_month) AS loads
    FROM (SELECT *, date_trunc('month', received_at)::DATE AS load_month FROM {{ timesheet_shifts }})
    GROUP BY ALL
)
SELECT a.person_id, a.person_name, a.work_date, shifts, overtime_pay, total_pay,
    first_load, last_load, loads
FROM arrivals a
JOIN {{ timesheet_days }} b ON a.work_date = b.work_date
    AND a.person_id IS NOT DISTINCT FROM b.person_id
    AND a.person_name IS NOT DISTINCT FROM b.person_name
