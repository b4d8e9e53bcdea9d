WITH delayed AS (
    SELECT * EXCLUDE (loaded_at), min(loaded_at::DATE - day) AS delay
    FROM {{complete_deliveries}} GROUP BY ALL)
SELECT ticker, day, count(*) FILTER (delay >= 2) AS late_bars, max(delay)::INT AS max_delay_days,
       (sum(volume) FILTER (delay < 2))::BIGINT AS old_volume, sum(volume)::BIGINT AS day_volume,
       last(close_price ORDER BY ts, close_price) FILTER (delay < 2) AS old_close,
       last(close_price ORDER BY ts, close_price) AS day_close,
       max(high_price) FILTER (delay < 2) AS old_high, max(high_price) AS high,
       min(low_price) FILTER (delay < 2) AS old_low, min(low_price) AS low
FROM delayed
GROUP BY ticker, day
HAVING late_bars > 0
