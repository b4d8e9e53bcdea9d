WITH prices AS (SELECT ticker, ts, max(close_price) AS price FROM {{positive_bars}} GROUP BY ALL),
spans AS (SELECT ticker, min(ts)::DATE AS since, max(ts)::DATE AS until FROM prices GROUP BY ALL),
marks AS (
    SELECT ticker,
           unnest(generate_series(opens_at + INTERVAL 1 HOUR, closes_at, INTERVAL 1 HOUR)) AS mark
    FROM spans JOIN trading_days ON trade_date BETWEEN since AND until)
SELECT m.ticker, mark, price, ts AS price_ts, coalesce(ts < mark - INTERVAL 1 HOUR, false) AS carried
FROM marks m ASOF LEFT JOIN prices p ON p.ticker = m.ticker AND mark > ts
