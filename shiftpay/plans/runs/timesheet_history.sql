WITH events AS (
    SELECT * EXCLUDE (note), 'upsert' AS change_kind FROM timesheet
    UNION BY NAME
    SELECT * FROM timesheet_changes WHERE change_kind IN ('upsert', 'delete')
), winners AS (
    SELECT e.*
    FROM (SELECT DISTINCT entry_id, received_at AS moment FROM events) m
    JOIN events e ON e.entry_id = m.entry_id AND e.received_at <= m.moment
    QUALIFY 1 = row_number() OVER (
        PARTITION BY m.entry_id, m.moment ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
)
SELECT entry_id, change_id, person_name, person_id, shift_date, start_time, end_time, site_id,
    received_at AS known_from,
    lead(received_at) OVER (PARTITION BY entry_id ORDER BY received_at) AS known_until
FROM (SELECT DISTINCT * FROM winners)
QUALIFY change_kind = 'upsert'
