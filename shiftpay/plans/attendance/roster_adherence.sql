WITH spans AS (SELECT plan_id AS span_id, person_id, start_ts, end_ts FROM {{ valid_plans }})
SELECT span_id AS plan_id, person_id,
    length_us // 60000000 AS planned_minutes,
    covered_us // 60000000 AS covered_minutes,
    CASE WHEN covered_minutes = 0 THEN 'missed'
         WHEN covered_minutes = planned_minutes THEN 'worked'
         ELSE 'partial'
    END AS status
FROM {{ covered_spans }}
