WITH hours AS (
    SELECT site_id, start_ts, end_ts,
        unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM {{ timesheet_shifts }}
    WHERE received_at <= end_ts + INTERVAL 7 DAY
)
SELECT site_id, hour_start, count(*) AS shifts,
    sum(date_diff(
        'minute', greatest(start_ts, hour_start), least(end_ts, hour_start + INTERVAL 1 HOUR)
    ))::BIGINT AS worked_minutes
FROM hours
GROUP BY ALL
