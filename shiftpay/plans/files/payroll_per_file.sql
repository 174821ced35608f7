WITH statuses AS (
    SELECT file_id,
        CASE WHEN missing_columns <> '' THEN 'unusable'
             WHEN data_lines = 0 THEN 'empty'
             WHEN unreadable_lines > 0 THEN 'failed'
             ELSE 'paid'
        END AS status
    FROM {{ file_intake_audit }}
), shifts AS (
    SELECT *, file_id AS pay_run FROM {{ file_shifts }}
)
SELECT file_id, status, person_id, person_name,
    round(sum(total_pay), 2)::DECIMAL(18, 2) AS salary,
    round(sum(evening_pay), 2)::DECIMAL(18, 2) AS evening_part,
    round(sum(overtime_pay), 2)::DECIMAL(18, 2) AS overtime_part
FROM statuses
LEFT JOIN {{ standard_days }} ON pay_run = file_id AND status = 'paid'
GROUP BY ALL
