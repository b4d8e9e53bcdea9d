WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY ticker ORDER BY ts) + INTERVAL 15 MINUTE AS starts
    FROM {{clean_bars}} WHERE volume > 0),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ticker ORDER BY ts) AS burst FROM marked)
SELECT ticker, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS bar_count,
       sum(volume)::BIGINT AS volume, max(high_price) AS high, min(low_price) AS low
FROM numbered
GROUP BY ticker, burst
