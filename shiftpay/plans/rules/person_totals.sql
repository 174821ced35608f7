SELECT person_id, person_name,
    sum(shifts)::BIGINT AS shifts,
    count(*) AS days,
    sum(normal_q)::BIGINT AS normal_q,
    sum(evening_q)::BIGINT AS evening_q,
    sum(ot25_q)::BIGINT AS ot25_q,
    sum(ot50_q)::BIGINT AS ot50_q,
    sum(ot100_q)::BIGINT AS ot100_q,
    sum(normal_pay)::DECIMAL(18, 6) AS normal_pay,
    sum(evening_pay)::DECIMAL(18, 6) AS evening_pay,
    sum(overtime_pay)::DECIMAL(18, 6) AS overtime_pay
FROM {{ timesheet_days }}
GROUP BY ALL
