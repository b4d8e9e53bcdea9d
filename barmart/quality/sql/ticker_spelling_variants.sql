WITH strangers AS (
    SELECT ticker FROM bars UNION SELECT ticker FROM watchlists EXCEPT SELECT ticker FROM companies)
SELECT s.ticker, min(c.ticker) AS known_ticker,
       (SELECT count(*) FROM bars WHERE bars.ticker = s.ticker) AS bar_rows,
       (SELECT count(*) FROM watchlists WHERE watchlists.ticker = s.ticker) AS list_entries
FROM strangers s JOIN companies c
  ON upper(regexp_extract(c.ticker, '[^\pZ\p{Cc}\p{Cf}](?s:.*[^\pZ\p{Cc}\p{Cf}])?'))
   = upper(regexp_extract(s.ticker, '[^\pZ\p{Cc}\p{Cf}](?s:.*[^\pZ\p{Cc}\p{Cf}])?'))
GROUP BY s.ticker
