WITH counted AS (
    SELECT * FROM {{validate_payloads}}
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY ticker, run_date)),
runs AS (
    SELECT run_date, count(*) AS tickers, sum(entries) AS bars,
           count(*) FILTER (status != 'ok') AS bad_payloads,
           count(*) FILTER (ticker NOT IN (SELECT ticker FROM companies)) AS unknown_tickers
    FROM counted GROUP BY run_date),
passed AS (
    SELECT run_date, bars, if(run_date = min(run_date) OVER (), 'full', 'delta') AS outcome
    FROM runs WHERE bad_payloads + unknown_tickers = 0),
core AS (
    SELECT ticker, date, min(run_date) AS stored_on
    FROM {{payload_summaries}} JOIN passed USING (run_date)
    WHERE payload_id IN (SELECT payload_id FROM counted)
      AND (outcome = 'full' OR date = run_date - 1)
    GROUP BY ticker, date)
SELECT run_date, coalesce(outcome, 'failed') AS outcome, tickers, bad_payloads, unknown_tickers,
       (SELECT coalesce(arg_max(p.bars, p.run_date), 0)::BIGINT
        FROM passed p WHERE p.run_date <= runs.run_date) AS raw_rows,
       (SELECT count(*) FROM core WHERE stored_on <= runs.run_date) AS core_rows,
       (SELECT count(DISTINCT ticker) FROM core WHERE stored_on <= runs.run_date) AS mart_rows
FROM runs LEFT JOIN passed USING (run_date)
