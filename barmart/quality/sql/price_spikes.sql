WITH prices AS (SELECT ticker, day, ts, max(close_price) AS price FROM {{clean_bars}} GROUP BY ALL),
medians AS (
    SELECT ticker, day, list(price ORDER BY price) AS sorted,
           (sorted[(count(*) + 1) // 2] + sorted[count(*) // 2 + 1]) / 2 AS day_median
    FROM prices GROUP BY ticker, day HAVING count(*) >= 5)
SELECT ticker, ts, price, day_median, (price - day_median) * 100 / day_median AS deviation_pct
FROM prices JOIN medians USING (ticker, day)
WHERE day_median > 0 AND abs(price - day_median) > 0.2::DOUBLE * day_median
