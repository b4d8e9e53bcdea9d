-- Each payload with its series, or null if it has none.
WITH found AS (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) -> '$."Time Series (1min)"' AS series
    FROM payloads)
SELECT * REPLACE (CASE WHEN json_type(series) = 'OBJECT' THEN series END AS series) FROM found
