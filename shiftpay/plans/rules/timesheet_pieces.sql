-- The five pieces of each shift, numbered from 0. An empty piece does not end after its start.
SELECT *,
    greatest(start_ts, work_date + to_hours(12 * piece - 6)) AS piece_start,
    least(end_ts, work_date + to_hours(12 * piece + 6)) AS piece_end,
    greatest(date_diff('minute', piece_start, piece_end), 0) // 15 AS piece_q
FROM (SELECT *, unnest(range(5)) AS piece FROM {{ timesheet_shifts }})
