SELECT DISTINCT * EXCLUDE (payload_id, run_date) FROM {{sound_bars}}
