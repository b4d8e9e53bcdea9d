WITH timely AS (
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM {{complete_deliveries}}
    WHERE loaded_at BETWEEN ts AND ts + INTERVAL 48 HOUR)
SELECT ticker, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start,
       first(open_price ORDER BY ts, open_price) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY ts, close_price) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM timely
GROUP BY ALL
