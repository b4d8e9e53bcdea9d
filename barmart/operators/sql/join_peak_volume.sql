SELECT ticker, day, ts, volume, bool_or(date = day) AS own_peak
FROM {{clean_bars}} JOIN {{bar_summaries}} USING (ticker)
WHERE volume = max_volume
GROUP BY ALL
