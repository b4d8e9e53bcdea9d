SELECT ticker, interval_minutes, time_bucket(to_minutes(interval_minutes), ts) AS bucket_start,
       first(open_price ORDER BY ts, open_price) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY ts, close_price) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest([5, 15, 30, 60]) AS interval_minutes FROM {{clean_bars}})
GROUP BY ALL
