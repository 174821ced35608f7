WITH located AS (
    SELECT d.*, e.site_id, district,
        unnest(['site_month', 'site', 'district_month', 'district', 'month', 'total']) AS grain
    FROM {{ timesheet_days }} d
    LEFT JOIN employees e ON e.person_id = d.person_id
    LEFT JOIN sites s ON s.site_id = e.site_id
)
SELECT grain,
    if(grain IN ('month', 'total'), NULL, district) AS district,
    if(grain LIKE 'site%', site_id, NULL) AS site_id,
    if(grain LIKE '%month', pay_month, NULL) AS pay_month,
    count(DISTINCT (person_id, person_name)) AS persons,
    count(*) AS person_days,
    sum(total_pay)::DECIMAL(18, 6) AS total_pay,
    sum(evening_pay)::DECIMAL(18, 6) AS evening_pay,
    sum(overtime_pay)::DECIMAL(18, 6) AS overtime_pay
FROM located
GROUP BY 1, 2, 3, 4
