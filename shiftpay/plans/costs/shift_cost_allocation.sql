WITH shares AS (
    SELECT a.entry_id, a.site_id, a.person_id, a.person_name, a.work_date,
        (round(total_pay, 2) * 100)::BIGINT AS day_cents,
        day_cents * list_sum(a.bands) AS claim,
        if(claim = 0, 0, claim // total_q)::BIGINT AS share,
        if(claim = 0, 0, claim % total_q) AS remainder
    FROM {{ timesheet_bands }} a
    JOIN {{ timesheet_days }} b ON a.work_date = b.work_date
        AND a.person_id IS NOT DISTINCT FROM b.person_id
        AND a.person_name IS NOT DISTINCT FROM b.person_name
), ranked AS (
    SELECT *,
        day_cents - sum(share) OVER person_day AS left_over,
        row_number() OVER (person_day ORDER BY remainder DESC, entry_id) AS place
    FROM shares
    WINDOW person_day AS (PARTITION BY person_id, person_name, work_date)
)
SELECT entry_id, site_id, work_date,
    ((share + if(place <= left_over, 1, 0)) * 0.01)::DECIMAL(18, 2) AS cost
FROM ranked
