SELECT ticker, date::DATE AS day,
       concat_ws(',',
           if(s.day_volume = b.day_volume, NULL, 'day_volume'),
           if(s.date_start = b.date_start, NULL, 'date_start'),
           if(s.day_open = b.day_open, NULL, 'day_open'),
           if(s.date_end = b.date_end, NULL, 'date_end'),
           if(s.day_close = b.day_close, NULL, 'day_close'),
           if(s.diff_exchange IS NOT DISTINCT FROM b.diff_exchange, NULL, 'diff_exchange'),
           if(s.max_volume = b.max_volume, NULL, 'max_volume'),
           if(s.max_volume_interval = b.max_volume_interval, NULL, 'max_volume_interval'),
           if(s.high = b.high, NULL, 'high'),
           if(s.high_interval = b.high_interval, NULL, 'high_interval'),
           if(s.low = b.low, NULL, 'low'),
           if(s.low_interval = b.low_interval, NULL, 'low_interval')) AS differing,
       s.date_end < b.date_end AS stored_early,
       b.day_volume - s.day_volume AS missing_volume
FROM {{kept_core}} s JOIN {{bar_summaries}} b USING (ticker, date)
WHERE differing != ''
