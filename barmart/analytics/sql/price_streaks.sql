WITH steps AS (
    SELECT ticker, trade_date, day_close, lag(day_close) OVER w AS earlier, row_number() OVER w AS n
    FROM {{kept_closes}} WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
moves AS (
    SELECT *, if(day_close > earlier, 'up', 'down') AS direction,
           n - row_number() OVER (PARTITION BY ticker, direction ORDER BY n) AS run
    FROM steps WHERE day_close != earlier)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, direction,
       count(*)::INT AS day_count,
       (arg_max(day_close, n) - arg_min(earlier, n)) * 100 / arg_min(earlier, n) AS change_pct
FROM moves
GROUP BY ticker, direction, run
HAVING count(*) >= 3
