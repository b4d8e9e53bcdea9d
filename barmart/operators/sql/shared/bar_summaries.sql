-- One summary per ticker and day of the archive.
SELECT day::TIMESTAMP AS date,
       sum(volume)::BIGINT AS day_volume,
       min(ts) AS date_start,
       first(open_price ORDER BY ts, open_price) AS day_open,
       max(ts) AS date_end,
       last(close_price ORDER BY ts, close_price) AS day_close,
       (day_open - day_close) * 100 / nullif(day_open, 0) AS diff_exchange,
       max(volume) AS max_volume,
       first(ts ORDER BY volume DESC, ts) AS max_volume_interval,
       max(high_price) AS high,
       first(ts ORDER BY high_price DESC, ts) AS high_interval,
       min(low_price) AS low,
       first(ts ORDER BY low_price, ts) AS low_interval,
       ticker
FROM {{clean_bars}}
GROUP BY ticker, day
