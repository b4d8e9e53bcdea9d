WITH series AS (
    SELECT ticker, list(day_close ORDER BY trade_date) AS closes
    FROM {{kept_closes}} GROUP BY ticker),
steps AS (
    SELECT ticker, fast_days, slow_days, n, closes[n] AS start_close, closes[n + 1] AS end_close,
           closes[-1] / closes[50] AS hold_growth,
           list_avg(closes[n - fast_days + 1:n])
               > 1.000000001 * list_avg(closes[n - slow_days + 1:n]) AS held
    FROM (SELECT *, unnest(range(50, len(closes))) AS n FROM series),
         (VALUES (5), (10), (20)) fast(fast_days), (VALUES (30), (50)) slow(slow_days)),
stretches AS (
    SELECT ticker, fast_days, slow_days, held, hold_growth, count(*) AS days,
           arg_min(start_close, n) AS bought_at, arg_max(end_close, n) AS sold_at
    FROM (SELECT *, n - row_number() OVER (
              PARTITION BY ticker, fast_days, slow_days, held ORDER BY n) AS stretch FROM steps)
    GROUP BY ticker, fast_days, slow_days, held, hold_growth, stretch)
SELECT ticker, fast_days, slow_days,
       count(*) FILTER (held) AS trades,
       count(*) FILTER (held AND sold_at > bought_at) AS winning_trades,
       sum(if(held, days, 0))::BIGINT AS days_held,
       product(if(held, sold_at / bought_at, 1)) AS strategy_growth,
       any_value(hold_growth) AS hold_growth
FROM stretches
GROUP BY ticker, fast_days, slow_days
