-- Every series entry, as written and as typed values that are null where invalid.
WITH entries AS (
    SELECT * EXCLUDE (series), unnest(map_entries(series::MAP(VARCHAR, JSON))) AS entry
    FROM {{payload_series}}),
written AS (
    SELECT * EXCLUDE (entry), entry.key AS entry_name,
           json_extract_string(entry.value,
               ['$."1. open"', '$."2. high"', '$."3. low"', '$."4. close"']) AS price_texts,
           json_extract_string(entry.value, '$."5. volume"') AS volume_text
    FROM entries),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(entry_name, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(entry_name, '%Y-%m-%d %H:%M:%S') END AS ts,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END FOR t IN price_texts] AS prices,
           CASE WHEN regexp_full_match(volume_text, '[+-]?\d+')
                THEN try_cast(volume_text AS BIGINT) END AS volume
    FROM written)
SELECT *, ts IS NOT NULL AND volume IS NOT NULL AND list_count(prices) = 4 AS valid FROM typed
