WITH delayed AS (
    SELECT * EXCLUDE (loaded_at), min(loaded_at::DATE - day)::INT AS delay_days
    FROM {{complete_deliveries}} GROUP BY ALL)
SELECT DISTINCT day, delay_days, count(*) OVER (PARTITION BY day, delay_days) AS bar_count,
       cume_dist() OVER (PARTITION BY day ORDER BY delay_days) AS arrived_share
FROM delayed
