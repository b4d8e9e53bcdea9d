WITH stored AS (
    SELECT trade_date::TIMESTAMP AS date, * EXCLUDE (trade_date, company) FROM core_history),
winners AS (
    SELECT * EXCLUDE (payload_id, run_date) FROM {{payload_summaries}}
    WHERE date < run_date
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY run_date DESC, payload_id DESC) = 1)
SELECT *, 'kept' AS origin FROM stored ANTI JOIN winners USING (ticker, date)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN stored USING (ticker, date)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (ticker, date)
