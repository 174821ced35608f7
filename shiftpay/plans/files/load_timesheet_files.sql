WITH current_files AS (
    SELECT * FROM {{ file_headers }}
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT file_id, file_name, site_id, person_id, person_name, work_date, start_ts, end_ts
FROM current_files JOIN {{ file_shifts }} USING (file_id)
