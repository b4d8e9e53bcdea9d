SELECT * EXCLUDE (run_date)
FROM {{snapshot_summaries}}
WHERE run_date = (SELECT min(run_date) FROM payloads) OR date = run_date - 1
QUALIFY run_date = max(run_date) OVER (PARTITION BY ticker, date)
