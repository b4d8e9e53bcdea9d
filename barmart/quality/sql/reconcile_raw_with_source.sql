WITH sent AS (
    SELECT *, ts::DATE AS day FROM {{sound_bars}}
    QUALIFY rank() OVER (PARTITION BY ticker ORDER BY run_date DESC, payload_id DESC) = 1),
times AS (
    SELECT ticker, day, count(s.volume) > 0 AS in_source, count(b.volume) > 0 AS in_archive,
           bool_or(s.open_price = b.open_price AND s.high_price = b.high_price
                   AND s.low_price = b.low_price AND s.close_price = b.close_price
                   AND s.volume = b.volume) AS equal
    FROM sent s FULL JOIN {{clean_bars}} b USING (ticker, day, ts)
    GROUP BY ticker, day, ts)
SELECT ticker, day, count(*) FILTER (in_source) AS source_bars, count(*) FILTER (equal) AS matched,
       count(*) FILTER (NOT equal) AS differing, count(*) FILTER (NOT in_archive) AS missing,
       count(*) FILTER (NOT in_source) AS extra
FROM times
GROUP BY ticker, day
HAVING source_bars > 0
