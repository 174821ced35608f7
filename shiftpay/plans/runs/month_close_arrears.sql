WITH booked AS (
    SELECT *,
        greatest(
            pay_month,
            (date_trunc('month', received_at) - to_months(if(day(received_at) < 6, 1, 0)))::DATE
        ) AS run_month
    FROM {{ timesheet_shifts }}
), runs AS (
    SELECT person_id, person_name, pay_month, run_month, count(*) AS booked_shifts
    FROM booked
    GROUP BY ALL
), shifts AS (
    SELECT a.*, {'month': b.run_month, 'shifts': booked_shifts} AS pay_run
    FROM booked a
    JOIN runs b ON a.pay_month = b.pay_month AND a.run_month <= b.run_month
        AND a.person_id IS NOT DISTINCT FROM b.person_id
        AND a.person_name IS NOT DISTINCT FROM b.person_name
), to_date AS (
    SELECT person_id, person_name, pay_month AS work_month,
        pay_run.month AS run_month, pay_run.shifts AS shifts,
        round(sum(total_pay), 2)::DECIMAL(18, 2) AS salary_to_date
    FROM {{ standard_days }}
    GROUP BY ALL
)
SELECT *,
    (salary_to_date - lag(salary_to_date, 1, 0) OVER (
        PARTITION BY person_id, person_name, work_month ORDER BY run_month
    ))::DECIMAL(18, 2) AS payment
FROM to_date
