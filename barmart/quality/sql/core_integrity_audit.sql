WITH versions AS (
    SELECT *, count(*) AS copies FROM core_history GROUP BY ALL),
judged AS (
    SELECT *, (day_volume IS NOT NULL AND max_volume IS NOT NULL AND isfinite(day_open)
               AND isfinite(day_close) AND isfinite(high) AND isfinite(low)) IS TRUE AS filled,
           count(*) OVER (PARTITION BY ticker, trade_date) AS rivals
    FROM versions),
findings AS (
    SELECT ticker, trade_date, 'repeated' AS issue, copies - 1 AS n FROM judged WHERE copies > 1
    UNION ALL SELECT ticker, trade_date, 'conflicting', 1 FROM judged WHERE rivals > 1
    UNION ALL SELECT ticker, trade_date, 'missing_value', 1 FROM judged WHERE NOT filled
    UNION ALL SELECT ticker, trade_date, 'price_range', 1 FROM judged
        WHERE filled AND (low <= 0 OR day_open NOT BETWEEN low AND high
                          OR day_close NOT BETWEEN low AND high)
    UNION ALL SELECT ticker, trade_date, 'volume_range', 1 FROM judged
        WHERE filled AND max_volume NOT BETWEEN 0 AND day_volume)
SELECT ticker, trade_date, issue, sum(n)::BIGINT AS affected FROM findings GROUP BY ALL
