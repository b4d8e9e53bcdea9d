-- The history row that counts for each ticker and day.
SELECT *
FROM core_history
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY date_end DESC, day_volume, date_start, day_open, day_close, diff_exchange, max_volume,
             max_volume_interval, high, high_interval, low, low_interval, company) = 1
