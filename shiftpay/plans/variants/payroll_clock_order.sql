WITH quarters AS (
    SELECT person_id, person_name, work_date, piece IN (1, 3) AS is_daytime,
        row_number() OVER (
            PARTITION BY person_id, person_name, work_date
            ORDER BY piece_start + to_minutes(15 * step)
        ) AS position
    FROM (SELECT *, unnest(range(piece_q)) AS step FROM {{ timesheet_pieces }})
), priced AS (
    SELECT *,
        CASE WHEN position > 48 THEN 1.875
             WHEN position > 40 THEN 1.40625
             WHEN position > 32 THEN 1.171875
             WHEN is_daytime THEN 0.9375
             ELSE 1.225
        END AS rate
    FROM quarters
)
SELECT a.person_id, a.person_name, a.work_date,
    count(*) FILTER (position <= 32 AND is_daytime) AS normal_q,
    count(*) FILTER (position <= 32 AND NOT is_daytime) AS evening_q,
    count(*) FILTER (position > 32) AS overtime_q,
    coalesce(sum(rate), 0)::DECIMAL(18, 6) AS total_pay,
    (coalesce(sum(rate), 0) - min(a.total_pay))::DECIMAL(18, 6) AS difference
FROM {{ timesheet_days }} a
LEFT JOIN priced b ON a.work_date = b.work_date
    AND a.person_id IS NOT DISTINCT FROM b.person_id
    AND a.person_name IS NOT DISTINCT FROM b.person_name
GROUP BY ALL
