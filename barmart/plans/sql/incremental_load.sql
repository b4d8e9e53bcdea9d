WITH delta AS (
    SELECT * EXCLUDE (run_date) FROM {{snapshot_summaries}}
    WHERE run_date = (SELECT max(run_date) FROM payloads) AND date = run_date - 1),
core AS (
    SELECT * FROM {{kept_core}} ANTI JOIN delta USING (ticker, date)
    UNION ALL BY NAME
    SELECT * FROM delta)
SELECT date, core.ticker, if(c.ticker IS NULL, core.company, c.company) AS company,
       day_volume, day_open, day_close, diff_exchange,
       max_volume_interval, high_interval, low_interval
FROM core LEFT JOIN companies c ON c.ticker = core.ticker
QUALIFY date = max(date) OVER (PARTITION BY core.ticker)
