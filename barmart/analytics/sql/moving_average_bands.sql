WITH recent AS (
    SELECT ticker, trade_date, day_close,
           list(day_close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 49 PRECEDING) AS closes
    FROM {{kept_closes}})
SELECT ticker, trade_date, day_close,
       CASE WHEN len(closes) >= 20 THEN list_avg(closes[-20:]) END AS sma_20,
       CASE WHEN len(closes) = 50 THEN list_avg(closes) END AS sma_50,
       sma_20 + 2 * list_stddev_pop(closes[-20:]) AS upper_band,
       sma_20 - 2 * list_stddev_pop(closes[-20:]) AS lower_band
FROM recent
