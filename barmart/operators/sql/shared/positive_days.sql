-- Each ticker-day's open, close and volume, from its bars with positive prices.
SELECT ticker, day,
       first(open_price ORDER BY ts, open_price) AS day_open,
       last(close_price ORDER BY ts, close_price) AS day_close,
       (day_open - day_close) * 100 / day_open AS diff_exchange,
       sum(volume)::BIGINT AS day_volume
FROM {{positive_bars}}
GROUP BY ticker, day
