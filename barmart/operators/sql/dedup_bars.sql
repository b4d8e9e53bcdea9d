SELECT * EXCLUDE (loaded_at), count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM bars
GROUP BY ALL
