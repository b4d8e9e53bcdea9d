WITH b AS {{clean_bars}}
SELECT DISTINCT s.* REPLACE (v.ts AS max_volume_interval, h.ts AS high_interval, l.ts AS low_interval)
FROM {{bar_summaries}} s
JOIN b v ON v.ticker = s.ticker AND v.day = s.date AND v.volume = s.max_volume
JOIN b h ON h.ticker = s.ticker AND h.day = s.date AND h.high_price = s.high
JOIN b l ON l.ticker = s.ticker AND l.day = s.date AND l.low_price = s.low
