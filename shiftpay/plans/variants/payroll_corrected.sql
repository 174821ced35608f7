WITH pieces AS (SELECT *, true AS corrected FROM {{ timesheet_pieces }})
SELECT a.person_id, a.person_name,
    round(sum(a.total_pay), 2)::DECIMAL(18, 2) AS salary,
    round(sum(a.evening_pay), 2)::DECIMAL(18, 2) AS evening_part,
    round(sum(a.overtime_pay), 2)::DECIMAL(18, 2) AS overtime_part,
    count(*) FILTER (a.total_pay <> b.total_pay) AS affected_days,
    (round(sum(b.total_pay), 2) - round(sum(a.total_pay), 2))::DECIMAL(18, 2) AS overpaid
FROM {{ days_from_pieces }} a
JOIN {{ timesheet_days }} b ON a.work_date = b.work_date
    AND a.person_id IS NOT DISTINCT FROM b.person_id
    AND a.person_name IS NOT DISTINCT FROM b.person_name
GROUP BY ALL
