SELECT watchlist_id, trade_date, mean_return AS list_return,
       -earlier[3] AS value_at_risk,
       -list_avg(earlier[1:3]) AS expected_shortfall,
       -mean_return - value_at_risk > 1e-12 AS breached
FROM (
    SELECT *, list_sort(list(mean_return) OVER (
        PARTITION BY watchlist_id ORDER BY trade_date
        ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM {{watchlist_index}})
WHERE len(earlier) = 60
