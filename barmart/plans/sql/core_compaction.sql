WITH counts AS (
    SELECT ticker, trade_date::TIMESTAMP AS date,
           count(*) AS stored_rows, count(DISTINCT core_history) AS distinct_rows
    FROM core_history GROUP BY ticker, trade_date)
SELECT * FROM {{kept_core}} JOIN counts USING (ticker, date)
