-- The bars of all sound payloads.
SELECT payload_id, ticker, run_date, ts, prices[1] AS open_price, prices[2] AS high_price,
       prices[3] AS low_price, prices[4] AS close_price, volume
FROM {{payload_entries}}
QUALIFY bool_and(valid) OVER (PARTITION BY payload_id)
