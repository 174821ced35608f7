WITH staffed_minutes AS (
    SELECT site_id, moment, count(*) AS running
    FROM (
        SELECT site_id, unnest(range(start_ts, end_ts, INTERVAL 1 MINUTE)) AS moment
        FROM {{ timesheet_shifts }}
    )
    GROUP BY ALL
)
SELECT site_id, moment::DATE AS calendar_date,
    max(running) AS peak_shifts,
    first(moment ORDER BY running DESC, moment) AS peak_at,
    1440 - count(*) AS unstaffed_minutes
FROM staffed_minutes
GROUP BY ALL
