WITH by_name AS (
    SELECT person_id, person_name, sum(shifts) AS used, round(sum(total_pay), 2) AS salary
    FROM {{ timesheet_days }}
    GROUP BY ALL
), split AS (
    SELECT person_id, count(*) AS spellings,
        first(person_name ORDER BY person_name IS NULL, used DESC, person_name) AS main_name,
        sum(salary)::DECIMAL(18, 2) AS salary_split
    FROM by_name
    GROUP BY ALL
), shifts AS (
    SELECT * REPLACE ('' AS person_name), 0 AS pay_run FROM {{ timesheet_shifts }}
), merged AS (
    SELECT person_id, round(sum(total_pay), 2)::DECIMAL(18, 2) AS salary_merged
    FROM {{ standard_days }}
    GROUP BY ALL
)
SELECT *, (salary_merged - salary_split)::DECIMAL(18, 2) AS difference
FROM split JOIN merged USING (person_id)
WHERE spellings >= 2
