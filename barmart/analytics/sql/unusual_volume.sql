WITH judged AS (
    SELECT *, median(day_volume) OVER w AS usual_volume
    FROM {{kept_history}} WHERE day_volume > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 20)
SELECT ticker, trade_date, day_volume, usual_volume, day_volume / usual_volume AS ratio,
       diff_exchange, max_volume_interval
FROM judged
WHERE day_volume >= 3 * usual_volume
