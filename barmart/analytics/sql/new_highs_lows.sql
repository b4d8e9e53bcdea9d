WITH closes AS {{kept_closes}}
SELECT d.ticker, d.trade_date, if(d.day_close > max(e.day_close), 'high', 'low') AS kind, d.day_close,
       if(kind = 'high', max(e.day_close), min(e.day_close)) AS previous_extreme,
       if(kind = 'high', last(e.trade_date ORDER BY e.day_close, e.trade_date),
          last(e.trade_date ORDER BY e.day_close DESC, e.trade_date)) AS previous_date
FROM closes d
JOIN closes e ON e.ticker = d.ticker AND d.trade_date - e.trade_date BETWEEN 1 AND 90
GROUP BY d.ticker, d.trade_date, d.day_close
HAVING count(*) >= 20 AND d.day_close NOT BETWEEN min(e.day_close) AND max(e.day_close)
