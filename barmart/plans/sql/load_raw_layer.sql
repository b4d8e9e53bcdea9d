SELECT * EXCLUDE (payload_id)
FROM {{sound_bars}}
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY ticker, run_date)
