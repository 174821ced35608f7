WITH RECURSIVE teams (lead_id, member_id) AS (
    SELECT person_id, person_id FROM employees
    UNION
    SELECT lead_id, person_id FROM teams JOIN employees ON manager_id = member_id
), earnings AS (
    SELECT person_id AS member_id, sum(total_pay) AS total, sum(overtime_pay) AS overtime
    FROM {{ timesheet_days }}
    GROUP BY ALL
)
SELECT lead_id AS person_id, count(*) AS team_size,
    coalesce(sum(total), 0)::DECIMAL(18, 6) AS team_pay,
    coalesce(sum(overtime), 0)::DECIMAL(18, 6) AS team_overtime_pay
FROM teams LEFT JOIN earnings USING (member_id)
GROUP BY ALL
