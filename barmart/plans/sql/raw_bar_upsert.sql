SELECT * EXCLUDE (day),
       count(DISTINCT (open_price, high_price, low_price, close_price, volume))
           OVER (PARTITION BY ticker, ts) AS versions
FROM {{complete_deliveries}}
QUALIFY row_number() OVER (
    PARTITION BY ticker, ts
    ORDER BY loaded_at DESC, volume DESC, open_price DESC, high_price DESC, low_price DESC,
             close_price DESC) = 1
