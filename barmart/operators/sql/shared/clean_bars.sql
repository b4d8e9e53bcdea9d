-- Each complete bar once.
SELECT DISTINCT * EXCLUDE (loaded_at) FROM {{complete_deliveries}}
