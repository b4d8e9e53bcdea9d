-- Each complete bar with positive prices once.
SELECT * FROM {{clean_bars}} WHERE least(open_price, high_price, low_price, close_price) > 0
