WITH governed_shifts AS (
    SELECT *, policy_id AS pay_run
    FROM (
        SELECT *, unnest((SELECT list(policy_id) FROM pay_policies)) AS policy_id
        FROM {{ timesheet_shifts }}
    )
    JOIN pay_policies USING (policy_id)
), months AS (
    SELECT a.pay_run AS policy_id, a.pay_month, a.person_id, a.person_name,
        sum(a.total_pay) AS total, sum(a.evening_pay) AS evening, sum(a.overtime_pay) AS overtime,
        sum(a.total_pay - b.total_pay) AS gain
    FROM {{ governed_days }} a
    JOIN {{ timesheet_days }} b ON a.work_date = b.work_date
        AND a.person_id IS NOT DISTINCT FROM b.person_id
        AND a.person_name IS NOT DISTINCT FROM b.person_name
    GROUP BY ALL
)
SELECT policy_id, pay_month,
    sum(total)::DECIMAL(18, 6) AS total_pay,
    sum(evening)::DECIMAL(18, 6) AS evening_pay,
    sum(overtime)::DECIMAL(18, 6) AS overtime_pay,
    sum(gain)::DECIMAL(18, 6) AS cost_change,
    count(*) FILTER (gain > 0) AS gainers,
    count(*) FILTER (gain < 0) AS losers
FROM months
GROUP BY ALL
