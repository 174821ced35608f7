SELECT plan_id, person_id, site_id, start_ts
FROM {{ valid_plans }} plan
WHERE site_id IN (SELECT site_id FROM sites WHERE has_clock)
    AND NOT EXISTS (
        SELECT 1 FROM clock_punches punch
        WHERE direction = 'in' AND punch.person_id = plan.person_id AND punch.site_id = plan.site_id
            AND punched_at BETWEEN start_ts - INTERVAL 2 HOUR AND start_ts + INTERVAL 2 HOUR
            AND received_at <= start_ts + INTERVAL 24 HOUR
    )
