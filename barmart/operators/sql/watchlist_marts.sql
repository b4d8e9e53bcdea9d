SELECT DISTINCT watchlist_id, ticker, date, day_volume, day_open, day_close, diff_exchange,
       max_volume_interval, high_interval, low_interval
FROM watchlists JOIN {{latest_bar_summaries}} USING (ticker)
