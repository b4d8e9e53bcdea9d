WITH RECURSIVE closes AS MATERIALIZED (
    SELECT ticker, trade_date, day_close,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n
    FROM {{kept_closes}}),
lines AS (
    SELECT ticker, trade_date, day_close AS ema_12, day_close AS ema_26,
           0::DOUBLE AS macd, 0::DOUBLE AS signal_line, n
    FROM closes WHERE n = 1
    UNION ALL
    SELECT c.ticker, c.trade_date,
           2 / 13 * day_close + (1 - 2 / 13) * ema_12 AS fast,
           2 / 27 * day_close + (1 - 2 / 27) * ema_26 AS slow,
           fast - slow, 2 / 10 * (fast - slow) + (1 - 2 / 10) * signal_line, c.n
    FROM lines JOIN closes c ON c.ticker = lines.ticker AND c.n = lines.n + 1)
SELECT * EXCLUDE (n) FROM lines
