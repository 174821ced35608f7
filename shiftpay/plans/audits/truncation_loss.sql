WITH losses AS (
    SELECT entry_id, person_id, person_name, pay_month, minutes,
        min(minutes) - 15 * sum(piece_q) AS lost
    FROM {{ timesheet_pieces }}
    GROUP BY ALL
)
SELECT person_id, person_name, pay_month,
    count(*) AS shifts,
    sum(minutes)::BIGINT AS worked_minutes,
    count(*) FILTER (lost > 0) AS losing_shifts,
    sum(lost)::BIGINT AS lost_minutes
FROM losses
GROUP BY ALL
HAVING lost_minutes > 0
