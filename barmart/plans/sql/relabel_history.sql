SELECT trade_date::TIMESTAMP AS date, h.* EXCLUDE (trade_date, company),
       if(c.ticker IS NULL, h.company, c.company) AS company,
       CASE WHEN c.ticker IS NULL THEN 'unknown'
            WHEN h.company IS NOT DISTINCT FROM c.company THEN 'same'
            ELSE 'changed' END AS label_status
FROM core_history h LEFT JOIN companies c ON c.ticker = h.ticker
