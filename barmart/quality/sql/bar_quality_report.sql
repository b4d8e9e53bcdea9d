WITH flags AS (
    SELECT ticker,
           (ts IS NOT NULL AND volume IS NOT NULL AND isfinite(open_price) AND isfinite(high_price)
            AND isfinite(low_price) AND isfinite(close_price)) IS TRUE AS whole,
           open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 AS cheap,
           high_price < open_price OR high_price < close_price OR high_price < low_price
               OR low_price > open_price OR low_price > close_price AS crossed,
           volume < 0 AS negative,
           ts != date_trunc('minute', ts) AS uneven,
           NOT EXISTS (FROM trading_days WHERE ts >= opens_at AND ts < closes_at) AS closed
    FROM bars)
SELECT ticker, count(*) AS bar_rows, count(*) FILTER (NOT whole) AS incomplete,
       count(*) FILTER (whole AND cheap) AS non_positive_price,
       count(*) FILTER (whole AND crossed) AS bad_range,
       count(*) FILTER (whole AND negative) AS negative_volume,
       count(*) FILTER (whole AND uneven) AS off_minute,
       count(*) FILTER (whole AND closed) AS off_session,
       count(*) FILTER (whole AND NOT (cheap OR crossed OR negative OR uneven OR closed)) AS clean
FROM flags
GROUP BY ticker
