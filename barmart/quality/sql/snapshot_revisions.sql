WITH b AS MATERIALIZED {{load_raw_layer}},
pairs AS (
    SELECT ticker, run_date, lag(run_date) OVER w AS previous_run_date,
           greatest(min(ts), lag(min(ts)) OVER w) AS since,
           least(max(ts), lag(max(ts)) OVER w) AS until
    FROM b GROUP BY ticker, run_date
    WINDOW w AS (PARTITION BY ticker ORDER BY run_date)
    QUALIFY previous_run_date IS NOT NULL),
sides AS (
    SELECT p.run_date, previous_run_date, b.run_date = p.run_date AS is_new, b.* EXCLUDE (run_date)
    FROM pairs p JOIN b USING (ticker)
    WHERE b.run_date IN (p.run_date, previous_run_date) AND ts BETWEEN since AND until)
SELECT ticker, run_date, ts, previous_run_date,
       CASE WHEN o.volume IS NULL THEN 'added' WHEN n.volume IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.close_price AS old_close, n.close_price AS new_close,
       o.volume AS old_volume, n.volume AS new_volume
FROM (FROM sides WHERE NOT is_new) o
FULL JOIN (FROM sides WHERE is_new) n USING (ticker, run_date, previous_run_date, ts)
WHERE (o.open_price, o.high_price, o.low_price, o.close_price, o.volume)
      IS DISTINCT FROM (n.open_price, n.high_price, n.low_price, n.close_price, n.volume)
