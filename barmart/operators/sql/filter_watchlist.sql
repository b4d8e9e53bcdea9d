SELECT * EXCLUDE (day) FROM {{clean_bars}} SEMI JOIN watchlists USING (ticker)
