WITH timeline AS (
    SELECT ticker, company, NULL::TIMESTAMP AS valid_from FROM companies
    UNION ALL
    SELECT ticker, arg_max(company, rename_id), changed_at FROM company_renames
    WHERE company IS NOT NULL AND changed_at IS NOT NULL GROUP BY ticker, changed_at),
changes AS (
    SELECT * FROM timeline
    WINDOW edits AS (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER edits = 1 OR company IS DISTINCT FROM lag(company) OVER edits)
SELECT ticker, (row_number() OVER w)::INT AS version, company, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)
