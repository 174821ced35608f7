WITH days AS (
    SELECT person_id, person_name, work_date, sum(minutes // 15)::BIGINT AS worked_q
    FROM {{ timesheet_shifts }}
    GROUP BY ALL
)
SELECT a.*,
    (sum(b.worked_q) FILTER (b.work_date > a.work_date - 7))::BIGINT AS last_7_q,
    sum(b.worked_q)::BIGINT AS last_28_q,
    count(*) FILTER (b.work_date > a.work_date - 7) AS days_in_7
FROM days a
JOIN days b ON b.work_date BETWEEN a.work_date - 27 AND a.work_date
    AND a.person_id IS NOT DISTINCT FROM b.person_id
    AND a.person_name IS NOT DISTINCT FROM b.person_name
GROUP BY ALL
