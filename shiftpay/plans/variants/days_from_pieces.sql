-- The exact pay of each person-day, from `pieces` with their `piece_q` and a `corrected` flag.
WITH flagged AS (
    SELECT *, hour(start_ts) >= 18 AND end_ts > work_date + INTERVAL 30 HOUR AS night_first
    FROM pieces
), summed AS (
    SELECT person_id, person_name, work_date, corrected,
        sum(if(piece = if(night_first, 2, 0), piece_q, 0))::BIGINT AS before_q,
        sum(if(piece IN (1, 3) OR piece = 4 AND NOT corrected, piece_q, 0))::BIGINT AS day_q,
        sum(if(piece = if(night_first, 4, 2), piece_q, 0))::BIGINT AS after_q
    FROM flagged
    GROUP BY ALL
)
SELECT *,
    before_q + day_q + after_q AS total_q,
    if(corrected AND before_q > 32, 0, least(day_q, 32 - before_q)) AS normal_q,
    1.225 * (least(total_q, 32) - normal_q) AS evening_pay,
    1.171875 * greatest(total_q - 32, 0) + 0.234375 * greatest(total_q - 40, 0)
        + 0.46875 * greatest(total_q - 48, 0) AS overtime_pay,
    0.9375 * normal_q + evening_pay + overtime_pay AS total_pay
FROM summed
