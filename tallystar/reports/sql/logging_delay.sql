SELECT client, count(*) AS entry_count,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_days,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_days,
       max(delay) AS max_days, count(*) FILTER (delay > 7) AS late_entries
FROM (SELECT client, CAST(make_timestamp(epoch_us(logged_at)) AS DATE) - work_date AS delay FROM unique_entries)
GROUP BY client
