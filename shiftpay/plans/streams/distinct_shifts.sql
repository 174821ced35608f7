-- Each distinct shift, with the entries that are copies of it.
SELECT person_id, person_name, start_ts, end_ts, shift_q, list(entry_id) AS entry_ids
FROM {{ parse_shift_times }}
GROUP BY ALL
