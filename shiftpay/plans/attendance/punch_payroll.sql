WITH punches AS (SELECT * FROM clock_punches),
shifts AS (
    SELECT person_id, '' AS person_name, punched_at::DATE AS work_date,
        punched_at AS start_ts, out_at AS end_ts, 0 AS pay_run
    FROM {{ paired_punches }}
    WHERE status = 'shift'
)
SELECT person_id, pay_month, sum(shifts)::BIGINT AS shifts,
    round(sum(total_pay), 2)::DECIMAL(18, 2) AS salary,
    round(sum(evening_pay), 2)::DECIMAL(18, 2) AS evening_part,
    round(sum(overtime_pay), 2)::DECIMAL(18, 2) AS overtime_part
FROM {{ standard_days }}
GROUP BY ALL
