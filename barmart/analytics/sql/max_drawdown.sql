WITH peaks AS (
    SELECT ticker, trade_date, day_close,
           max(day_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak
    FROM {{kept_closes}}),
worst AS (
    SELECT *, (peak - day_close) * 100 / peak AS fall FROM peaks
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, trade_date) = 1)
SELECT ticker, fall AS drawdown_pct,
       min(d.trade_date) FILTER (fall > 0 AND d.day_close = w.peak) AS peak_date,
       min(w.trade_date) FILTER (fall > 0) AS trough_date,
       min(d.trade_date) FILTER (fall > 0 AND d.trade_date > w.trade_date
                                 AND d.day_close >= w.peak) AS recovery_date
FROM worst w JOIN peaks d USING (ticker)
GROUP BY ticker, fall
