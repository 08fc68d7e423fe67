SELECT client, month_start, coalesce(sum(hours_logged) FILTER (held_at_close), 0) AS hours_at_close,
       coalesce(sum(hours_logged) FILTER (valid_to IS NULL), 0) AS hours_now,
       hours_now - hours_at_close AS restated_hours
FROM (SELECT *, CAST(date_trunc('month', work_date) AS DATE) AS month_start,
             epoch_us(month_start + INTERVAL 1 MONTH) AS closes_at,
             epoch_us(valid_from) < closes_at AND coalesce(epoch_us(valid_to) >= closes_at, true) AS held_at_close
      FROM entry_versions WHERE fault IS NULL)
WHERE held_at_close OR valid_to IS NULL
GROUP BY client, month_start
