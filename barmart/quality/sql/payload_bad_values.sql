WITH fields AS (
    SELECT payload_id, entry_name, ticker,
           unnest(['ts', 'open', 'high', 'low', 'close', 'volume']) AS field,
           unnest([entry_name, price_texts[1], price_texts[2], price_texts[3], price_texts[4],
                   volume_text]) AS raw_value,
           unnest([ts IS NULL, prices[1] IS NULL, prices[2] IS NULL, prices[3] IS NULL,
                   prices[4] IS NULL, volume IS NULL]) AS faulty
    FROM {{payload_entries}})
SELECT payload_id, entry_name, field, ticker,
       if(raw_value IS NULL, 'missing', 'invalid') AS problem, raw_value
FROM fields
WHERE faulty
