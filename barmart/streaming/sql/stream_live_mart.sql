SELECT date, ticker, company, day_volume, day_open, day_close, diff_exchange,
       max_volume_interval, high_interval, low_interval
FROM {{latest_bar_summaries}} JOIN companies USING (ticker)
