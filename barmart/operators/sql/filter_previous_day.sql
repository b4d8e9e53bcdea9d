SELECT * FROM {{bar_summaries}} QUALIFY date = max(date) OVER ()
