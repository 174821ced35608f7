-- Every row of `entries` with its date and times read, or the reason why they cannot be.
WITH trimmed AS (
    SELECT *,
        nullif(trim(shift_date, ' '), '') AS date_text,
        nullif(trim(start_time, ' '), '') AS start_text,
        nullif(trim(end_time, ' '), '') AS end_text
    FROM entries
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              AND right(date_text, 4) BETWEEN '1900' AND '2999'
            THEN try_strptime(date_text, '%d.%m.%Y')::DATE END AS work_date,
        CASE WHEN regexp_full_match(start_text, '[0-9]{1,2}:[0-5][0-9]')
              AND lpad(start_text, 5, '0') < '24:00'
            THEN try_cast(start_text AS TIME) END AS start_clock,
        CASE WHEN end_text = '24:00' THEN TIME '00:00'
             WHEN regexp_full_match(end_text, '[0-9]{1,2}:[0-5][0-9]')
              AND lpad(end_text, 5, '0') < '24:00'
            THEN try_cast(end_text AS TIME) END AS end_clock
    FROM trimmed
)
SELECT *,
    CASE WHEN date_text IS NULL THEN 'missing_date'
         WHEN work_date IS NULL THEN 'bad_date'
         WHEN start_text IS NULL THEN 'missing_start'
         WHEN start_clock IS NULL THEN 'bad_start'
         WHEN end_text IS NULL THEN 'missing_end'
         WHEN end_clock IS NULL THEN 'bad_end'
    END AS reason
FROM parsed
