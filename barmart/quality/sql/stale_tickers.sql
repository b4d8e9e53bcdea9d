WITH latest AS (SELECT ticker, max(ts) AS last_ts FROM {{clean_bars}} GROUP BY ticker),
lagging AS (
    SELECT *, (SELECT count(*) FROM trading_days
               WHERE trade_date > l.last_ts::DATE
                 AND trade_date <= (SELECT max(last_ts)::DATE FROM latest))::INT AS days_behind
    FROM latest l)
SELECT ticker, c.ticker IS NOT NULL AS known, last_ts, days_behind,
       CASE WHEN last_ts IS NULL THEN 'no_data' WHEN days_behind = 0 THEN 'fresh'
            ELSE 'stale' END AS status
FROM lagging FULL JOIN companies c USING (ticker)
