WITH days AS (
    SELECT day, count(*) FILTER (day_close > day_open) AS advancers,
           count(*) FILTER (day_close < day_open) AS decliners,
           count(*) FILTER (day_close = day_open) AS unchanged,
           coalesce(sum(day_volume) FILTER (day_close > day_open), 0)::BIGINT AS up_volume,
           coalesce(sum(day_volume) FILTER (day_close < day_open), 0)::BIGINT AS down_volume,
           median(diff_exchange) AS median_diff
    FROM {{positive_days}} GROUP BY day)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY day))::BIGINT AS breadth_line FROM days
