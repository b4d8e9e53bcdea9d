-- The summaries of each known ticker's last sound payload of each run.
SELECT s.* EXCLUDE (payload_id), company
FROM {{payload_summaries}} s JOIN companies USING (ticker)
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY ticker, run_date)
