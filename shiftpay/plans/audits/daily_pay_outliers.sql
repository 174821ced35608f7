WITH persons AS (
    SELECT person_id, person_name,
        list_sort(list(total_pay)) AS amounts, ceil(count(*) / 2)::BIGINT AS middle
    FROM {{ timesheet_days }}
    GROUP BY ALL
    HAVING count(*) >= 10
), usual AS (
    SELECT person_id, person_name,
        amounts[middle] AS usual_pay,
        list_sort([abs(amount - amounts[middle]) FOR amount IN amounts])[middle] AS usual_deviation
    FROM persons
)
SELECT a.person_id, a.person_name, work_date, total_pay, usual_pay,
    usual_deviation::DECIMAL(18, 6) AS usual_deviation
FROM {{ timesheet_days }} a
JOIN usual b ON a.person_id IS NOT DISTINCT FROM b.person_id
    AND a.person_name IS NOT DISTINCT FROM b.person_name
WHERE abs(total_pay - usual_pay) > greatest(5 * usual_deviation, 15)
