WITH traded AS (
    SELECT DISTINCT ticker, day, opens_at, closes_at, date_trunc('minute', ts) AS moment
    FROM {{clean_bars}} JOIN trading_days ON day = trade_date AND ts >= opens_at AND ts < closes_at),
fenced AS (
    SELECT ticker, day, moment FROM traded
    UNION SELECT ticker, day, opens_at - INTERVAL 1 MINUTE FROM traded
    UNION SELECT ticker, day, closes_at FROM traded),
gaps AS (
    SELECT ticker, day, moment + INTERVAL 1 MINUTE AS gap_start,
           lead(moment) OVER (PARTITION BY ticker, day ORDER BY moment) AS gap_end
    FROM fenced)
SELECT *, date_diff('minute', gap_start, gap_end)::INT AS minutes FROM gaps WHERE minutes >= 60
