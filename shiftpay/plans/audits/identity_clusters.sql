WITH RECURSIVE persons AS (
    SELECT person_id, person_name, count(*) AS shifts
    FROM {{ timesheet_shifts }}
    WHERE person_id IS NOT NULL
    GROUP BY ALL
), reachable (person_id, member_id) AS (
    SELECT person_id, person_id FROM persons
    UNION
    SELECT r.person_id, namesake.person_id
    FROM reachable r
    JOIN persons member ON member.person_id = r.member_id
    JOIN persons namesake ON namesake.person_name = member.person_name
)
SELECT r.person_id,
    min(member_id) AS cluster_id,
    count(DISTINCT member_id) AS cluster_ids,
    count(DISTINCT person_name) AS cluster_names,
    sum(shifts)::BIGINT AS cluster_shifts
FROM reachable r JOIN persons member ON member.person_id = r.member_id
GROUP BY ALL
