WITH b AS {{clean_bars}},
s AS {{bar_summaries}},
v AS (SELECT * FROM b SEMI JOIN s ON s.ticker = b.ticker AND s.max_volume = b.volume)
SELECT DISTINCT s.* REPLACE (v.ts AS max_volume_interval, h.ts AS high_interval, l.ts AS low_interval)
FROM s
JOIN v ON v.ticker = s.ticker AND v.day = s.date
JOIN b h ON h.ticker = s.ticker AND h.day = s.date AND h.high_price = s.high
JOIN b l ON l.ticker = s.ticker AND l.day = s.date AND l.low_price = s.low
