WITH paired AS (SELECT *, avg(r) OVER (PARTITION BY trade_date) AS market FROM {{kept_returns}})
SELECT ticker, count(*) AS return_count,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(r, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_intercept(r, market) END AS alpha,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT r) > 1
            THEN corr(r, market) END AS correlation
FROM paired
GROUP BY ticker
HAVING count(*) >= 30
