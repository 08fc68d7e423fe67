SELECT work_tracking_id, count(*) AS fact_rows, count(DISTINCT entry_id) AS distinct_entries,
       sum(hours_logged) AS hours_logged, count(DISTINCT billable) = 2 AS mixed_billable
FROM facts GROUP BY work_tracking_id HAVING count(*) > 1
