SELECT date, ticker, company, day_volume, day_open, day_close, diff_exchange,
       max_volume_interval, high_interval, low_interval
FROM {{kept_core}}
QUALIFY date = max(date) OVER (PARTITION BY ticker)
