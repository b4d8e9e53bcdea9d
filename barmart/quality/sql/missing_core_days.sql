WITH calendar AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM trading_days),
spans AS (SELECT ticker, min(trade_date) AS since, max(trade_date) AS until FROM core_history GROUP BY ALL),
expected AS (SELECT ticker, calendar.* FROM spans JOIN calendar ON trade_date BETWEEN since AND until),
absent AS (
    SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS stretch
    FROM expected ANTI JOIN core_history USING (ticker, trade_date))
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INT AS missing_days
FROM absent
GROUP BY ticker, stretch
