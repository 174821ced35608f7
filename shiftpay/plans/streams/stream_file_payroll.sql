WITH shifts AS (SELECT *, 0 AS pay_run FROM {{ load_timesheet_files }}),
sources AS (
    SELECT person_id, person_name, date_trunc('month', work_date)::DATE AS pay_month,
        count(DISTINCT file_id) AS source_files
    FROM shifts
    GROUP BY ALL
)
SELECT a.*,
    round(sum(total_pay), 2)::DECIMAL(18, 2) AS salary,
    round(sum(evening_pay), 2)::DECIMAL(18, 2) AS evening_part,
    round(sum(overtime_pay), 2)::DECIMAL(18, 2) AS overtime_part
FROM sources a
JOIN {{ standard_days }} b ON a.pay_month = b.pay_month
    AND a.person_id IS NOT DISTINCT FROM b.person_id
    AND a.person_name IS NOT DISTINCT FROM b.person_name
GROUP BY ALL
