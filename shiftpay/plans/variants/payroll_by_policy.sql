WITH assigned AS (
    SELECT s.*, policy_id AS pay_run
    FROM {{ timesheet_shifts }} s
    LEFT JOIN employees e ON e.person_id = s.person_id
    LEFT JOIN sites home ON home.site_id = e.site_id
    LEFT JOIN pay_policies p ON p.pay_scheme = home.pay_scheme AND valid_from <= work_date
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY valid_from DESC, policy_id DESC) = 1
), governed_shifts AS (
    SELECT * FROM assigned JOIN {{ all_terms }} ON pay_run IS NOT DISTINCT FROM policy_id
)
SELECT person_id, person_name, pay_month, pay_run AS policy_id, count(*) AS days,
    round(sum(total_pay), 2)::DECIMAL(18, 2) AS salary,
    round(sum(evening_pay), 2)::DECIMAL(18, 2) AS evening_part,
    round(sum(overtime_pay), 2)::DECIMAL(18, 2) AS overtime_part
FROM {{ governed_days }}
GROUP BY ALL
