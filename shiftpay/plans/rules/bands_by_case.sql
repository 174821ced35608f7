-- The bands of `governed_shifts`, which carry their terms, spelled out for the nine cases.
-- s and e are the shift's ends and m1 to m4 the marks, all in microseconds; q is a quarter.
WITH marked AS (
    SELECT *,
        work_date + to_hours(day_start_hour) AS day_start,
        work_date + to_hours(day_end_hour) AS day_end,
        day_start + INTERVAL 1 DAY AS next_day_start,
        day_end + INTERVAL 1 DAY AS next_day_end,
        epoch_us(start_ts) AS s, epoch_us(end_ts) AS e,
        epoch_us(day_start) AS m1, epoch_us(day_end) AS m2,
        epoch_us(next_day_start) AS m3, epoch_us(next_day_end) AS m4,
        900000000 AS q
    FROM governed_shifts
), classified AS (
    SELECT *,
        CASE WHEN s < m1 THEN CASE WHEN e <= m1 THEN 1 WHEN e <= m2 THEN 2 ELSE 3 END
             WHEN s < m2 THEN CASE WHEN e <= m2 THEN 4 WHEN e <= m3 THEN 5 ELSE 6 END
             ELSE CASE WHEN e <= m3 THEN 7 WHEN e <= m4 THEN 8 ELSE 9 END
        END AS shift_case
    FROM marked
)
SELECT *,
    CASE shift_case
        WHEN 1 THEN [(e - s) // q, 0, 0]
        WHEN 2 THEN [(m1 - s) // q, (e - m1) // q, 0]
        WHEN 3 THEN [(m1 - s) // q, (m2 - m1) // q, (e - m2) // q]
        WHEN 4 THEN [0, (e - s) // q, 0]
        WHEN 5 THEN [0, (m2 - s) // q, (e - m2) // q]
        WHEN 6 THEN [0, (m2 - s) // q + (e - m3) // q, (m3 - m2) // q]
        WHEN 7 THEN [0, 0, (e - s) // q]
        WHEN 8 THEN [(m3 - s) // q, (e - m3) // q, 0]
        WHEN 9 THEN [(m3 - s) // q, (e - m3) // q, (e - m4) // q]
    END AS bands,
    bands[1] AS evening_before_q, bands[2] AS day_q, bands[3] AS evening_after_q
FROM classified
