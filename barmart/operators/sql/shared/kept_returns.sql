-- Each close over the previous one, minus 1.
SELECT ticker, trade_date,
       day_close / lag(day_close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r
FROM {{kept_closes}}
QUALIFY r IS NOT NULL
