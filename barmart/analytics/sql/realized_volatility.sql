WITH moves AS (
    SELECT ticker, day,
           ln(max(close_price) / lag(max(close_price)) OVER (PARTITION BY ticker, day ORDER BY ts)) AS r
    FROM {{positive_bars}} GROUP BY ticker, day, ts)
SELECT ticker, day, count(*) AS return_count, sqrt(sum(r * r)) AS realized_vol,
       max(abs(r)) AS largest_move
FROM moves
WHERE r IS NOT NULL
GROUP BY ALL
