-- Spreading the calls over several ticks changes nothing in what is fetched.
SELECT * FROM {{fetch_intraday_snapshots}}
