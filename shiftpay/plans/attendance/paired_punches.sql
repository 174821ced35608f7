-- The usable rows of `punches`: one row per pair, and one per punch without a partner.
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY punched_at, punch_id) AS position
    FROM (SELECT DISTINCT * FROM punches WHERE person_id IS NOT NULL AND direction IN ('in', 'out'))
), pairs AS (
    SELECT a.punch_id, b.punch_id AS out_punch_id, b.punched_at AS out_at
    FROM ordered a
    JOIN ordered b ON b.person_id = a.person_id AND b.position = a.position + 1
    WHERE a.direction = 'in' AND b.direction = 'out'
        AND b.punched_at > a.punched_at AND b.punched_at <= a.punched_at + INTERVAL 24 HOUR
)
SELECT punch_id, person_id, if(out_at IS NULL, 'lone_' || direction, 'shift') AS status,
    punched_at, out_punch_id, out_at
FROM ordered LEFT JOIN pairs USING (punch_id)
WHERE punch_id NOT IN (SELECT out_punch_id FROM pairs)
