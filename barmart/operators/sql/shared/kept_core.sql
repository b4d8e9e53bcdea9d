-- The kept history in the core layer's columns.
SELECT trade_date::TIMESTAMP AS date, * EXCLUDE (trade_date) FROM {{kept_history}}
