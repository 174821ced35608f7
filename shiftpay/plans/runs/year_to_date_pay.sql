WITH months AS {{ monthly_payroll }}
SELECT a.person_id, a.person_name, a.pay_month, a.salary,
    (sum(b.salary) FILTER (year(b.pay_month) = year(a.pay_month)))::DECIMAL(18, 2) AS ytd_salary,
    (sum(b.overtime_part) FILTER (year(b.pay_month) = year(a.pay_month)))::DECIMAL(18, 2)
        AS ytd_overtime,
    (sum(a.salary - b.salary) FILTER (b.pay_month + INTERVAL 1 MONTH = a.pay_month))::DECIMAL(18, 2)
        AS salary_change
FROM months a
JOIN months b ON b.pay_month <= a.pay_month
    AND a.person_id IS NOT DISTINCT FROM b.person_id
    AND a.person_name IS NOT DISTINCT FROM b.person_name
GROUP BY ALL
