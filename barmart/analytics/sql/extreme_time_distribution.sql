WITH days AS {{bar_summaries}},
times AS (
    SELECT ticker, unnest(['max_volume', 'high', 'low']) AS kind,
           unnest([max_volume_interval, high_interval, low_interval]) AS ts
    FROM days)
SELECT kind, hour(ts)::INT AS hour_of_day, count(*) AS ticker_days,
       count(DISTINCT ticker) AS tickers, count(*) / (SELECT count(*) FROM days) AS share
FROM times
GROUP BY kind, hour_of_day
