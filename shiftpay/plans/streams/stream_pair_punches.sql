WITH punches AS (
    SELECT * FROM clock_punches
    WHERE received_at BETWEEN punched_at - INTERVAL 48 HOUR AND punched_at + INTERVAL 48 HOUR
)
SELECT * FROM {{ paired_punches }}
