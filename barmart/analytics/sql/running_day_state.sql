WITH running AS (
    SELECT DISTINCT ticker, ts, max(close_price) OVER (PARTITION BY ticker, ts) AS price,
           (sum(volume) OVER w)::BIGINT AS volume_so_far,
           max(high_price) OVER w AS high_so_far, min(low_price) OVER w AS low_so_far, day_open
    FROM {{bar_day_context}}
    WINDOW w AS (PARTITION BY ticker, date ORDER BY ts))
SELECT * EXCLUDE (day_open), (day_open - price) * 100 / nullif(day_open, 0) AS diff_so_far
FROM running
