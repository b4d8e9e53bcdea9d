WITH context AS {{bar_day_context}},
matches AS (
    SELECT ticker, 'max_volume' AS kind, ts, max_volume::DOUBLE AS extreme_value
    FROM context WHERE volume = max_volume
    UNION SELECT ticker, 'high', ts, high FROM context WHERE high_price = high
    UNION SELECT ticker, 'low', ts, low FROM context WHERE low_price = low)
SELECT ticker, ts::DATE AS day, kind, ts, extreme_value,
       (row_number() OVER (PARTITION BY ticker, day, kind ORDER BY ts))::INT AS tie_rank,
       (count(*) OVER (PARTITION BY ticker, day, kind))::INT AS ties
FROM matches
