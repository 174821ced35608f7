WITH patterns AS (
    SELECT site_id,
        (hour(start_ts) * 60 + minute(start_ts))::INTEGER AS start_minute,
        (hour(end_ts) * 60 + minute(end_ts))::INTEGER AS end_minute,
        count(*) OVER (PARTITION BY site_id) AS site_shifts
    FROM {{ timesheet_shifts }}
)
SELECT *, count(*) AS estimated_shifts
FROM patterns
GROUP BY ALL
HAVING estimated_shifts >= 0.01 * site_shifts
