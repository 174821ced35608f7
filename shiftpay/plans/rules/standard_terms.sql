-- The standard rules as a row of terms.
SELECT 3.75 AS hourly_wage, 1.15 AS evening_extra, 6 AS day_start_hour, 18 AS day_end_hour,
    32 AS regular_q, 8 AS tier1_q, 8 AS tier2_q,
    1.25 AS tier1_factor, 1.50 AS tier2_factor, 2.00 AS tier3_factor
