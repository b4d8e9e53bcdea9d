SELECT date, ticker, company, day_volume, day_open, day_close, diff_exchange,
       max_volume_interval, high_interval, low_interval
FROM {{snapshot_summaries}}
WHERE run_date = (SELECT min(run_date) FROM payloads)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
