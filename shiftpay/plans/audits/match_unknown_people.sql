WITH unknown AS (
    SELECT person_id, person_name, count(*) AS shifts,
        translate(person_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS wanted
    FROM {{ timesheet_shifts }} ANTI JOIN employees USING (person_id)
    WHERE person_name IS NOT NULL
    GROUP BY ALL
), register AS (
    SELECT person_id AS employee_id,
        translate(
            trim(person_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS known
    FROM employees
), pairs AS (
    -- levenshtein counts bytes, so each character of a pair is first given a one-byte code.
    SELECT wanted, employee_id,
        array_to_string(list_distinct(regexp_extract_all(wanted || known, '(?s).')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS codes,
        levenshtein(translate(wanted, letters, codes), translate(known, letters, codes)) AS distance
    FROM (SELECT DISTINCT wanted FROM unknown)
    JOIN register ON length(known) BETWEEN length(wanted) - 2 AND length(wanted) + 2
)
SELECT person_id, person_name, shifts,
    count(employee_id) AS candidates,
    first(employee_id ORDER BY distance, employee_id) AS employee_id,
    min(distance)::INTEGER AS distance
FROM unknown LEFT JOIN (SELECT * FROM pairs WHERE distance <= 2) USING (wanted)
GROUP BY ALL
