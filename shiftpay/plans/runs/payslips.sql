WITH lines AS (
    SELECT person_id, person_name, pay_month,
        unnest(['base', 'evening', 'overtime_25', 'overtime_50', 'overtime_100']) AS item,
        unnest([total_q, evening_q, ot25_q, ot50_q, ot100_q]) AS quarters,
        unnest([3.75, 1.15, 0.9375, 1.875, 3.75])::DECIMAL(8, 4) AS hourly_rate
    FROM {{ timesheet_days }}
)
SELECT person_id, person_name, pay_month, item,
    sum(quarters * 0.25)::DECIMAL(18, 2) AS paid_hours,
    hourly_rate,
    sum(quarters * 0.25 * hourly_rate)::DECIMAL(18, 6) AS amount
FROM lines
GROUP BY ALL
HAVING item = 'base' OR sum(quarters) <> 0
