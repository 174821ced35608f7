-- Each move prices the person's two days twice: as they stand before it (step 0) and after it (step 1).
WITH january AS (
    SELECT *,
        (work_date + INTERVAL 1 YEAR)::DATE AS corrected_date,
        year(work_date) = year(received_at) - 1 AND corrected_date <= received_at::DATE AS misdated
    FROM {{ timesheet_shifts }}
    WHERE month(work_date) = 1
), moves AS (
    SELECT *, unnest([0, 1]) AS step FROM january WHERE misdated
), placed AS (
    SELECT s.*,
        {'entry_id': m.entry_id, 'source': m.work_date, 'target': m.corrected_date, 'step': step} AS pay_run,
        to_years(if(s.misdated AND s.entry_id < m.entry_id + step, 1, 0)) AS shift_by
    FROM moves m
    JOIN january s ON s.person_id IS NOT DISTINCT FROM m.person_id
        AND s.person_name IS NOT DISTINCT FROM m.person_name
        AND day(s.work_date) = day(m.work_date)
), shifts AS (
    SELECT * REPLACE (
        (work_date + shift_by)::DATE AS work_date, start_ts + shift_by AS start_ts, end_ts + shift_by AS end_ts
    )
    FROM placed
), signed AS (
    SELECT pay_run, person_id, person_name, work_date AS priced_date,
        if(pay_run.step = 1, total_pay, -total_pay) AS change
    FROM {{ standard_days }}
)
SELECT pay_run.entry_id AS entry_id, person_id, person_name,
    pay_run.source AS work_date, pay_run.target AS corrected_date,
    sum(if(priced_date = pay_run.source, -change, 0))::DECIMAL(18, 6) AS pay_removed,
    sum(if(priced_date = pay_run.target, change, 0))::DECIMAL(18, 6) AS pay_added
FROM signed
GROUP BY ALL
