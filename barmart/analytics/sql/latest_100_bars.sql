SELECT ticker, ts, (row_number() OVER (PARTITION BY ticker ORDER BY ts DESC))::INT AS recency,
       open_price, high_price, low_price, close_price, volume
FROM {{raw_bar_upsert}}
QUALIFY recency <= 100
