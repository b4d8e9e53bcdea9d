WITH linked AS (
    SELECT *, lag(trade_date) OVER w AS previous_date, lag(day_close) OVER w AS previous_close,
           first_value(day_close) OVER w AS origin
    FROM {{kept_closes}} WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, trade_date, day_close, previous_date, previous_close,
       CASE WHEN isfinite(day_open) AND day_open > 0
            THEN (day_open - previous_close) * 100 / previous_close END AS gap_pct,
       (day_close - previous_close) * 100 / previous_close AS return_pct,
       (day_close - origin) * 100 / origin AS total_pct
FROM linked
