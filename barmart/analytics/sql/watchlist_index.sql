SELECT watchlist_id, trade_date, count(*) AS members, avg(r) AS mean_return,
       100 * product(1 + avg(r)) OVER (PARTITION BY watchlist_id ORDER BY trade_date) AS index_level
FROM (SELECT DISTINCT * FROM watchlists) JOIN {{kept_returns}} USING (ticker)
GROUP BY watchlist_id, trade_date
