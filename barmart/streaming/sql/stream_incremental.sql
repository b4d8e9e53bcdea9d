SELECT * EXCLUDE (run_date) FROM {{snapshot_summaries}} WHERE date = run_date - 1
