WITH counts AS (
    SELECT payload_id, count(*) AS n, count(*) FILTER (valid IS NOT TRUE) AS bad
    FROM {{payload_entries}} GROUP BY payload_id)
SELECT payload_id, ticker, run_date,
       CASE WHEN series IS NULL THEN 'missing_series' WHEN n IS NULL THEN 'empty_series'
            WHEN bad > 0 THEN 'bad_value' ELSE 'ok' END AS status,
       if(series IS NULL, NULL, coalesce(n, 0)) AS entries,
       if(series IS NULL, NULL, coalesce(bad, 0)) AS bad_entries
FROM {{payload_series}} LEFT JOIN counts USING (payload_id)
