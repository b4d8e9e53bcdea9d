WITH answers AS (
    SELECT s.ticker, len(json_keys(series)) AS entries, strlen(body) AS body_bytes,
           row_number() OVER (PARTITION BY s.ticker ORDER BY payload_id) AS attempt
    FROM {{payload_series}} s JOIN payloads USING (payload_id)
    WHERE s.run_date = (SELECT max(run_date) FROM payloads)),
used AS (
    SELECT * FROM answers WHERE attempt <= 2 AND entries > 0
    QUALIFY attempt = min(attempt) OVER (PARTITION BY ticker))
SELECT DISTINCT ticker, (SELECT max(run_date) FROM payloads) AS run_date,
       coalesce(attempt, 2)::INT AS attempts, attempt IS NOT NULL AS fetched, entries, body_bytes
FROM watchlists LEFT JOIN used USING (ticker)
WHERE ticker IS NOT NULL
