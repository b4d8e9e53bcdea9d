WITH days AS {{positive_days}},
boards AS (
    SELECT *, 'gainers' AS board,
           row_number() OVER (PARTITION BY day ORDER BY diff_exchange, ticker) AS place
    FROM days WHERE diff_exchange < 0
    UNION ALL
    SELECT *, 'losers', row_number() OVER (PARTITION BY day ORDER BY diff_exchange DESC, ticker)
    FROM days WHERE diff_exchange > 0
    UNION ALL
    SELECT *, 'most_active', row_number() OVER (PARTITION BY day ORDER BY day_volume DESC, ticker)
    FROM days)
SELECT day, board, place::INT AS place, ticker, company, diff_exchange, day_volume
FROM boards LEFT JOIN companies USING (ticker)
WHERE place <= 10
