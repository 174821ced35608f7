WITH rejections AS (
    SELECT entry_id FROM shift_reviews
    WHERE rejected IS NOT NULL
    QUALIFY rejected
        AND row_number() OVER (PARTITION BY entry_id ORDER BY reviewed_at DESC, review_id DESC) = 1
), new_days AS (
    WITH shifts AS (SELECT *, 0 AS pay_run FROM {{ timesheet_shifts }} ANTI JOIN rejections USING (entry_id))
    SELECT * FROM {{ standard_days }}
)
SELECT * FROM {{ wage_differences }}
