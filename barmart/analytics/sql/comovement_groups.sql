WITH RECURSIVE edges AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS partner
    FROM {{watchlist_correlations}} WHERE correlation >= 0.8),
reach AS (
    SELECT DISTINCT ticker, ticker AS reached
    FROM {{kept_returns}} SEMI JOIN watchlists USING (ticker)
    UNION
    SELECT reach.ticker, partner FROM reach JOIN edges ON edges.ticker = reached)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE edges.ticker = reach.ticker) AS links
FROM reach
GROUP BY ticker
