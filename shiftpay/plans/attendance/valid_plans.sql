-- Each plan that has an ID and lasts up to 24 hours, once.
SELECT DISTINCT plan_id, site_id, start_ts, end_ts, start_ts::DATE AS work_date,
    trim(person_id, ' ') AS person_id, nullif(trim(person_name, ' '), '') AS person_name
FROM planned_shifts
WHERE trim(person_id, ' ') <> '' AND end_ts > start_ts AND end_ts <= start_ts + INTERVAL 24 HOUR
