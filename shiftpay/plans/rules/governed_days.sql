-- The bands, hours and exact pay of each person-day of `governed_shifts`, per `pay_run`.
WITH summed AS (
    SELECT pay_run, person_id, person_name, work_date,
        hourly_wage, evening_extra, regular_q, tier1_q, tier2_q,
        tier1_factor, tier2_factor, tier3_factor,
        count(*) AS shifts,
        sum(evening_before_q)::BIGINT AS evening_before_q,
        sum(day_q)::BIGINT AS day_q,
        sum(evening_after_q)::BIGINT AS evening_after_q
    FROM {{ bands_by_case }}
    GROUP BY ALL
), divided AS (
    SELECT *,
        evening_before_q + day_q + evening_after_q AS total_q,
        total_q > regular_q AS is_overtime,
        if(is_overtime, total_q - regular_q, 0) AS overtime_q,
        least(overtime_q, tier1_q) AS ot25_q,
        least(overtime_q - ot25_q, tier2_q) AS ot50_q,
        overtime_q - ot25_q - ot50_q AS ot100_q,
        if(evening_before_q + day_q > regular_q, regular_q - evening_before_q, day_q) AS normal_q,
        total_q - overtime_q - normal_q AS evening_q
    FROM summed
)
SELECT *,
    date_trunc('month', work_date)::DATE AS pay_month,
    (normal_q * hourly_wage * 0.25)::DECIMAL(18, 6) AS normal_pay,
    (evening_q * (hourly_wage + evening_extra) * 0.25)::DECIMAL(18, 6) AS evening_pay,
    ((ot25_q * tier1_factor + ot50_q * tier2_factor + ot100_q * tier3_factor)
        * hourly_wage * 0.25)::DECIMAL(18, 6) AS overtime_pay,
    (normal_pay + evening_pay + overtime_pay)::DECIMAL(18, 6) AS total_pay
FROM divided
