WITH days AS (
    SELECT ticker, day FROM {{clean_bars}}
    UNION SELECT ticker, trade_date FROM core_history
    UNION SELECT ticker, NULL FROM companies)
SELECT ('0x' || md5(days.ticker)[:15])::BIGINT AS ticker_key, days.ticker, company,
       c.ticker IS NOT NULL AS known, min(day) AS first_day, max(day) AS last_day
FROM days LEFT JOIN companies c ON c.ticker = days.ticker
GROUP BY ALL
