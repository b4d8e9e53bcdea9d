SELECT DISTINCT watchlist_id, ticker, ts, open_price, close_price,
       (open_price - close_price) * 100 / open_price AS diff_exchange
FROM {{positive_bars}} JOIN watchlists USING (ticker)
WHERE abs(diff_exchange) >= 1
