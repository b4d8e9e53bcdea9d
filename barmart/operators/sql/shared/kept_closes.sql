-- The kept days with a usable close.
SELECT * FROM {{kept_history}} WHERE isfinite(day_close) AND day_close > 0
