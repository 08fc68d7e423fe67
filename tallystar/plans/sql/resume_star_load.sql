SELECT date, count(*) AS fact_rows, count(DISTINCT work_tracking_id) AS distinct_keys,
       sum(hours_logged) AS hours_logged, count(*) AS resolved_rows
FROM facts GROUP BY date
