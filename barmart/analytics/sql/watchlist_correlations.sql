WITH moves AS {{kept_returns}},
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(DISTINCT watchlist_id) AS shared_lists
    FROM watchlists a JOIN watchlists b USING (watchlist_id)
    WHERE a.ticker < b.ticker GROUP BY ALL)
SELECT ticker_a, ticker_b, shared_lists, count(*) AS common_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM pairs
JOIN moves a ON a.ticker = ticker_a
JOIN moves b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
GROUP BY ticker_a, ticker_b, shared_lists
HAVING count(*) >= 30
