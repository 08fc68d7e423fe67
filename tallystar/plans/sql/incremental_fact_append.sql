SELECT CAST(date_trunc('quarter', make_timestamp(epoch_us(logged_at))) AS DATE) AS load_quarter_start,
       CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(*) AS fact_rows, sum(hours_logged) AS hours_logged
FROM facts GROUP BY ALL
