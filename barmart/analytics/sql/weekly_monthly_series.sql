SELECT ticker, grain, date_trunc(grain, trade_date)::DATE AS period_start,
       count(*)::INT AS day_count, sum(day_volume)::BIGINT AS volume,
       first(day_open ORDER BY trade_date) AS period_open,
       last(day_close ORDER BY trade_date) AS period_close,
       (period_open - period_close) * 100 / nullif(period_open, 0) AS diff_exchange,
       max(high) AS high, first(high_interval ORDER BY high DESC, trade_date) AS high_interval,
       min(low) AS low, first(low_interval ORDER BY low, trade_date) AS low_interval
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {{kept_history}})
WHERE day_volume IS NOT NULL AND isfinite(day_open) AND isfinite(day_close)
  AND isfinite(high) AND isfinite(low)
GROUP BY ticker, grain, period_start
