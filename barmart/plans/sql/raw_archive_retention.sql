WITH days AS (
    SELECT ticker, coalesce(ts, loaded_at)::DATE AS day, count(*) AS rows_before
    FROM bars GROUP BY ALL),
oldest_kept AS (SELECT max(loaded_at)::DATE - 30 FROM bars),
stored AS (
    SELECT ticker, trade_date::TIMESTAMP AS date
    FROM (FROM core_history UNION ALL FROM core_recent)),
added AS (
    SELECT *, date::DATE AS day
    FROM {{bar_summaries}} ANTI JOIN stored USING (ticker, date)
    WHERE date < (FROM oldest_kept))
SELECT ticker, day,
       CASE WHEN day >= (FROM oldest_kept) THEN 'kept'
            WHEN date IS NULL THEN 'dropped'
            ELSE 'summarised' END AS action,
       rows_before, if(day >= (FROM oldest_kept), rows_before, 0) AS rows_after,
       day_volume, day_open, day_close, high, low
FROM days LEFT JOIN added USING (ticker, day)
