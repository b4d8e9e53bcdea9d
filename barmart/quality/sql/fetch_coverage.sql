WITH watched AS (SELECT DISTINCT ticker FROM watchlists WHERE ticker IS NOT NULL),
dates AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM payloads),
fetches AS (
    SELECT run_date, ticker IN (SELECT ticker FROM watched) AS wanted,
           bool_or(status = 'ok') AS sound, arg_min(status, payload_id) AS first_status
    FROM {{validate_payloads}} GROUP BY run_date, ticker),
counts AS (
    SELECT run_date, (SELECT count(*) FROM watched) AS expected,
           count(*) FILTER (wanted AND sound) AS loaded,
           count(*) FILTER (wanted AND NOT sound) AS failed,
           count(*) FILTER (wanted AND sound AND first_status != 'ok') AS recovered,
           count(*) FILTER (NOT wanted) AS unexpected
    FROM dates LEFT JOIN fetches USING (run_date) GROUP BY run_date)
SELECT run_date, expected, loaded, failed, expected - loaded - failed AS absent, recovered, unexpected
FROM counts
