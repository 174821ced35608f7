WITH shifts AS (SELECT *, 0 AS pay_run FROM {{ file_shifts }})
SELECT person_id, person_name,
    round(sum(total_pay), 2)::DECIMAL(18, 2) AS salary,
    round(sum(evening_pay), 2)::DECIMAL(18, 2) AS evening_part,
    round(sum(overtime_pay), 2)::DECIMAL(18, 2) AS overtime_part
FROM {{ standard_days }}
GROUP BY ALL
ORDER BY person_id NULLS FIRST, person_name NULLS FIRST
