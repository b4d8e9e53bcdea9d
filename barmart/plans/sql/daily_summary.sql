SELECT s.*, company FROM {{bar_summaries}} s JOIN companies USING (ticker)
