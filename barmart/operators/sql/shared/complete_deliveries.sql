-- Deliveries with a time, a volume and four finite prices.
SELECT *, ts::DATE AS day
FROM bars
WHERE ts IS NOT NULL AND volume IS NOT NULL
  AND isfinite(open_price) AND isfinite(high_price)
  AND isfinite(low_price) AND isfinite(close_price)
