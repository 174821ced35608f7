SELECT entry_id, site_id, pay_month,
    (row_number() OVER (site_month ORDER BY sha256('audit:' || entry_id)))::INTEGER AS draw,
    count(*) OVER site_month AS group_shifts,
    group_shifts / least(group_shifts, 5) AS weight
FROM {{ timesheet_shifts }}
WINDOW site_month AS (PARTITION BY site_id, pay_month)
QUALIFY draw <= 5
