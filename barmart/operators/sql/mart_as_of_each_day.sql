SELECT d.trade_date AS as_of, ticker, h.trade_date::TIMESTAMP AS date,
       day_volume, day_open, day_close, diff_exchange, (as_of - h.trade_date)::INT AS age_days
FROM trading_days d JOIN {{kept_history}} h ON h.trade_date <= d.trade_date
QUALIFY h.trade_date = max(h.trade_date) OVER (PARTITION BY as_of, ticker)
