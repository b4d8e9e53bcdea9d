-- The summary of each ticker's latest day in the archive.
SELECT * FROM {{bar_summaries}} QUALIFY date = max(date) OVER (PARTITION BY ticker)
