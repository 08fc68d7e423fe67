SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS fact_rows,
       count(DISTINCT date) AS work_days, count(DISTINCT work_tracking_id) AS distinct_keys,
       sum(hours_logged) AS hours_logged, min(project_id) AS min_project_id, max(project_id) AS max_project_id
FROM facts GROUP BY ALL
