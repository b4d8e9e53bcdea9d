WITH slots AS (
    SELECT ticker, strftime(time_bucket(INTERVAL 30 MINUTE, ts), '%H:%M') AS slot,
           sum(volume)::BIGINT AS volume, count(DISTINCT day) AS active_days
    FROM {{clean_bars}} WHERE volume > 0 GROUP BY ALL)
SELECT *, volume / sum(volume) OVER (PARTITION BY ticker) AS share,
       sum(volume) OVER (PARTITION BY ticker ORDER BY slot)
           / sum(volume) OVER (PARTITION BY ticker) AS cumulative_share
FROM slots
