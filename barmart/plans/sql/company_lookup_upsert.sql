WITH edits AS (
    SELECT * FROM company_renames WHERE company IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY changed_at DESC, rename_id DESC) = 1)
SELECT coalesce(c.ticker, e.ticker) AS ticker, coalesce(e.company, c.company) AS company,
       CASE WHEN c.ticker IS NULL THEN 'inserted'
            WHEN e.ticker IS NOT NULL AND e.company IS DISTINCT FROM c.company THEN 'updated'
            ELSE 'unchanged' END AS action,
       changed_at
FROM companies c FULL JOIN edits e ON e.ticker = c.ticker
