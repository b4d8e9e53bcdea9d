SELECT b.* EXCLUDE (day), s.* EXCLUDE (ticker, max_volume_interval, high_interval, low_interval)
FROM {{clean_bars}} b JOIN {{bar_summaries}} s ON s.ticker = b.ticker AND s.date = b.day
