WITH phased AS (
    SELECT *, unnest(['all', CASE WHEN ts::TIME < TIME '09:30' THEN 'pre'
                                  WHEN ts::TIME < TIME '16:00' THEN 'regular'
                                  ELSE 'post' END]) AS phase
    FROM {{positive_bars}} WHERE volume >= 0)
SELECT ticker, day, phase, count(*) AS bar_count, sum(volume)::BIGINT AS volume,
       sum(volume * (high_price + low_price + close_price) / 3) AS turnover,
       turnover / nullif(sum(volume), 0) AS vwap
FROM phased
GROUP BY ticker, day, phase
