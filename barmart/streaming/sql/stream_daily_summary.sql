SELECT * FROM {{bar_summaries}}
